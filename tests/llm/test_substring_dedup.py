"""Test chaining and alignment against quadratic references, and substring deduplication on injected duplicates."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemover.llm.chain_screen import screen_chains, sketch_words
from lakemover.llm.chaining import Anchor, align_chain, chain_anchors, edit_distance
from lakemover.llm.seed_chains import SeedChains
from lakemover.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    TextGenerator,
    index_by_id,
    split_words,
)
from tests.support import bag, physical_plan, session_settings

LETTER_LISTS = st.lists(st.sampled_from("abc"), max_size=12)
ANCHOR_SETS = st.sets(
    st.builds(Anchor, st.integers(0, 80), st.integers(0, 80), st.integers(1, 9)),
    min_size=1,
    max_size=25,
)


@settings(deadline=None)
@given(LETTER_LISTS, LETTER_LISTS)
def test_edit_distance_matches_reference_levenshtein(left, right):
    @cache
    def levenshtein(i, j):
        if not i or not j:
            return i + j
        substitution_cost = levenshtein(i - 1, j - 1) + (left[i - 1] != right[j - 1])
        return min(
            levenshtein(i - 1, j) + 1, levenshtein(i, j - 1) + 1, substitution_cost
        )

    assert edit_distance(left, right) == levenshtein(len(left), len(right))


@settings(deadline=None)
@given(ANCHOR_SETS)
def test_best_chain_matches_exhaustive_predecessor_search(anchors):
    def gap_cost(left, right):
        return 0.25 * (right.start - left.end + right.source_start - left.source_end)

    def precedes(left, right):
        return left.end <= right.start and left.source_end <= right.source_start

    @cache
    def best_score(anchor):
        return anchor.length + max(
            [
                0,
                *[
                    best_score(prev) - gap_cost(prev, anchor)
                    for prev in anchors
                    if precedes(prev, anchor)
                ],
            ]
        )

    chains = chain_anchors(list(anchors), 0.25, max_gap=1000)
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(precedes(*pair) for chain in chains for pair in pairwise(chain))
    score = sum(anchor.length for anchor in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(map(best_score, anchors)))


def test_alignment_splits_at_unrelated_text_and_ignores_false_anchors():
    generator = TextGenerator(1)
    prefix = generator.words(20)
    suffix = generator.words(20)
    words = prefix + generator.words(30) + suffix
    source = prefix + generator.words(30) + suffix
    chain = [Anchor(5, 5, 8), Anchor(30, 30, 8), Anchor(55, 55, 8)]
    assert sorted(align_chain(words, source, chain, 0.8)) == [(0, 20, 0), (50, 70, 0)]


def test_exact_deduplication_matches_sliding_window_reference(spark, frame):
    generator = TextGenerator(2)
    passages = [generator.words(size) for size in (20, 49, 50, 50, 50, 51, 64, 300)]
    texts = [
        " ".join(
            generator.words(generator.choice([0, 30]))
            + first
            + generator.words(60)
            + second
            + generator.words(generator.choice([0, 9]))
        )
        for first, second in (generator.sample(passages, 2) for _ in range(60))
    ]
    docs = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generator.text(500)], start=-5
        )
    )
    seen, expected = set(), {}
    for doc_id, text in docs:
        words = split_words(text)
        windows = {i: tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        removed_positions = {
            i + offset
            for i, window in windows.items()
            if window in seen
            for offset in range(50)
        }
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(removed_positions)
        seen |= set(windows.values())
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result = index_by_id(
            remove_repeated_passages(frame(DOCS_SCHEMA, *docs).repartition(5))
        )
    assert {
        doc_id: (split_words(row.text), row.removed_words)
        for doc_id, row in result.items()
    } == expected
    assert all(
        result[doc_id].text == text for doc_id, text in docs if not expected[doc_id][1]
    )


def test_near_duplicates_are_reported_with_source_and_offsets(frame):
    generator = TextGenerator(3)
    passage = generator.words(150)
    variants = {
        doc_id: "  ".join(generator.edited(passage, 8)) for doc_id in range(2, 42)
    }
    duplicates = [
        (doc_id, f"😀 {generator.text(40)}\n{variant}\n{generator.text(40)}")
        for doc_id, variant in variants.items()
    ]
    result = index_by_id(
        remove_repeated_passages(
            frame(DOCS_SCHEMA, (1, " ".join(passage)), *duplicates).repartition(4)
        )
    )
    assert result[1].passages == []
    for doc_id, text in duplicates:
        (span,) = result[doc_id].passages
        assert (
            135 <= span.words <= 158
            and span.edits > 0
            and max(span.source_ids) < doc_id
        )
        assert text.index("\n") < span.start < span.end <= text.rindex("\n")
        assert result[doc_id].text == text[: span.start] + text[span.end :]


def test_deduplicates_long_document_suffix_and_single_word_runs(frame):
    long_doc_words = TextGenerator(4).words(200_000)
    docs = frame(
        DOCS_SCHEMA,
        (1, " ".join(long_doc_words)),
        (2, " ".join(long_doc_words[-60:])),
        (3, "so " * 5000),
        (4, "so " * 3000),
    )
    removed_df = remove_repeated_passages(docs).select("doc_id", "removed_words")
    assert dict(removed_df.collect()) == {1: 0, 2: 60, 3: 4950, 4: 3000}


def test_removes_repeated_phrase_runs_when_first_run_is_short(frame):
    generator = TextGenerator(7)
    runs = [
        ("so", 10),
        ("so", 50),
        ("so", 50),
        ("so", 137),
        ("so", 49),
        ("a b c", 4),
        ("a b c", 30),
        ("a b c", 30),
    ]
    texts = [
        f"{generator.text(30)} {f'{phrase} ' * repeats}{generator.text(30)}"
        for phrase, repeats in runs
    ]
    result = index_by_id(
        remove_repeated_passages(frame(DOCS_SCHEMA, *enumerate(texts)).repartition(3))
    )
    assert [result[doc_id].removed_words for doc_id in range(len(runs))] == [
        0,
        0,
        50,
        137,
        0,
        0,
        0,
        90,
    ]


def test_removes_exact_duplicates_when_all_fragments_first_occur_elsewhere(frame):
    generator, texts = TextGenerator(8), []
    for _ in range(20):
        passage = generator.words(50)
        texts += [
            passage[1:-1],
            *[generator.words(20) + passage + generator.words(20) for _ in range(2)],
        ]
        texts[-3] += (
            generator.words(20) + passage[-6:] + generator.words(20) + passage[:6]
        )
    result = index_by_id(
        remove_repeated_passages(
            frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts))).repartition(3)
        )
    )
    assert [result[doc_id].removed_words for doc_id in range(len(texts))] == [
        0,
        0,
        50,
    ] * 20


def test_near_duplicate_match_extends_far_beyond_seeds(frame):
    generator = TextGenerator(9)
    passage, variant = generator.words(1000), []
    for i in range(0, 1000, 4):
        variant += passage[i : i + 4] + generator.words(
            0 if 470 < i < 530 or i == 996 else 1
        )
    texts = [
        f"{generator.text(80)} {' '.join(words)} {generator.text(80)}"
        for words in (passage, variant)
    ]
    assert index_by_id(remove_repeated_passages(frame(DOCS_SCHEMA, *enumerate(texts))))[
        1
    ].removed_words == len(variant)


def test_detects_short_near_duplicates_with_many_edits(frame):
    generator, texts = TextGenerator(10), []
    cases = [
        (50, 5),
        (50, 10),
        (60, 6),
        (60, 9),
        (60, 12),
        (100, 10),
        (100, 15),
        (100, 20),
    ]
    for size, edits in cases:
        for _ in range(100):
            passage, edit_positions = generator.words(size), generator.sample(
                range(3, size - 3), edits
            )
            texts += [
                passage,
                [
                    generator.text(1) if i in edit_positions else word
                    for i, word in enumerate(passage)
                ],
            ]
    docs = [
        (doc_id, f"{generator.text(20)} {' '.join(words)} {generator.text(20)}")
        for doc_id, words in enumerate(texts)
    ]
    deduplicated = index_by_id(
        remove_repeated_passages(frame(DOCS_SCHEMA, *docs)).filter("removed_words > 0")
    )
    match_counts = Counter(cases[doc_id // 200] for doc_id in deduplicated)
    assert all(doc_id % 2 for doc_id in deduplicated)
    assert all(match_counts[case] >= 90 for case in cases), match_counts


def test_deduplicates_passage_within_single_document(frame):
    generator = TextGenerator(11)
    passage = generator.text(50)
    short_passage = generator.text(49)
    filler = generator.text(30)
    docs = frame(
        DOCS_SCHEMA,
        (1, f"{passage} {filler} {passage}"),
        (2, f"{short_passage} {generator.text(30)} {short_passage}"),
    )
    result = index_by_id(remove_repeated_passages(docs))
    assert result[1].text == f"{passage} {filler} " and result[1].passages[
        0
    ].source_ids == [1]
    assert result[2].passages == []


def test_compressed_shuffle_uses_under_12_bytes_per_seed(monkeypatch):
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    generator = TextGenerator(12)
    docs = pa.record_batch(
        {
            "doc_id": range(500),
            "text": [generator.text(204) for _ in range(500)],
            "row": range(500),
        }
    )
    (batch,) = SeedChains(5, 50, 0.1, 40)._send(50, docs)
    payload = b"".join(
        chunk for name in SeedChains.question for chunk in batch[name].to_pylist()
    )
    assert len(pa.compress(payload, "lz4")) < 12 * 500 * 200


def test_filters_spurious_chains_without_joining_per_chain(frame):
    generator = TextGenerator(13)
    source = generator.words(200)
    texts = [
        source,
        source[70:130],
        *[
            generator.words(30) + source[100:105] + generator.words(30)
            for _ in range(1500)
        ],
    ]
    sketches = sketch_words(frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts))))
    chains = frame(
        SeedChains.result_schema,
        *[(doc_id, 0, 0, 200, [30, 100, 5]) for doc_id in range(1, len(texts))],
    )
    filtered_df = screen_chains(chains, sketches, 50, 0.8)
    assert re.findall(r"Join \[(\w+)", physical_plan(filtered_df)) == ["doc_id"]
    assert bag(filtered_df.select("doc_id", "source_id", "anchors")) == {
        (1, 0, (30, 100, 5)): 1
    }


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(frame):
    text = TextGenerator(5).text(70)
    other_text = TextGenerator(6).text(70)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (5, text),
        (5, text),
        (5, other_text),
        (5, "short"),
        (6, None),
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, chains int, cut int, passages string",
        *[(*row, 1, None, "x") for row in rows],
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_words"]
    assert bag(result.select("doc_id", "text", "chains", "removed_words")) == {
        (None, text, 1, 0): 1,
        (4, text, 1, 0): 2,
        (5, "", 1, 70): 2,
        (5, other_text, 1, 0): 1,
        (5, "short", 1, 0): 1,
        (6, None, 1, 0): 1,
    }


def test_empty_table(frame):
    assert remove_repeated_passages(frame(DOCS_SCHEMA)).collect() == []
