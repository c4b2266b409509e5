"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakemover.llm import jaccard_join, shingle_matrix
from lakemover.llm.jaccard_join import drop_near_duplicates, jaccard_components
from lakemover.llm.tasks import map_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    TextGenerator,
    find_component_roots,
)
from tests.support import bag, session_settings


def brute_force(docs, width=5, percent=80):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    return {
        (doc_id, len(shingles[doc_id]), root): 1
        for doc_id, root in find_component_roots(shingles, edges).items()
    }


def make_near_duplicate_docs(seed: int) -> list[tuple[int, str | None]]:
    """Generate clusters around the threshold, sliding windows, shared passages and edge cases, with random IDs."""
    generator, texts = TextGenerator(seed), []
    for num_words, num_docs, max_edits in [
        (12, 6, 1),
        (60, 12, 2),
        (120, 90, 4),
        (400, 10, 14),
    ]:
        base = generator.words(num_words)
        texts += [
            " ".join(generator.edited(base, generator.randint(0, max_edits)))
            for _ in range(num_docs)
        ]
    chain = generator.words(300)
    passage = generator.text(70)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 9)]
    texts += [
        f"{generator.text(prefix_length)} {passage}"
        for prefix_length in (1, 4, 8, 9, 12, 16, 17, 30, 100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb ",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
    ]
    texts += ["x " * 9, "x " * 5]
    return list(zip(generator.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_components_match_brute_force(frame, width, percent):
    docs = make_near_duplicate_docs(width)
    result_df = jaccard_components(
        frame(DOCS_SCHEMA, *docs).repartition(5), width, percent
    )
    assert bag(result_df) == brute_force(docs, width, percent)


def test_multi_tile_groups_preserve_connectivity(spark, frame, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 2)
    docs = make_near_duplicate_docs(3)
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert bag(
            jaccard_components(frame(DOCS_SCHEMA, *docs).repartition(3))
        ) == brute_force(docs)


def test_star_shaped_cluster_needs_one_comparison_pass(frame, monkeypatch):
    generator, calls = TextGenerator(5), []
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(
        jaccard_join, "map_groups", lambda *args: calls.append(1) or map_groups(*args)
    )
    original = generator.text(100)
    docs_df = frame(
        DOCS_SCHEMA,
        (500, original),
        *[(i, f"{original} {generator.text(20)}") for i in range(300)],
    )
    assert (
        bag(jaccard_components(docs_df).select("component_id")) == {(0,): 301}
        and len(calls) == 1
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    short = TextGenerator(1).words(14)
    other = TextGenerator(2).words(15)
    long = TextGenerator(3).words(120_000)
    texts = [
        short,
        short[:12],
        other,
        other[:12],
        long,
        long[:100_000],
        long[:70_000] + TextGenerator(4).words(50_000),
    ]
    result_df = jaccard_components(
        frame(DOCS_SCHEMA, *[(i, " ".join(words)) for i, words in enumerate(texts)])
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_null_and_duplicate_ids_and_column_name_collisions(frame):
    text_a = TextGenerator(1).text(30)
    text_b = TextGenerator(2).text(30)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (9, text_b),
        (8, text_a),
        (None, "alone"),
        (3, None),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, node int, component_id int, is_least int",
        *[(*row, 1, None, 3) for row in rows],
    )
    expected = {
        (None, 26, 7): 1,
        (7, 26, 7): 2,
        (8, 26, 7): 1,
        (9, 26, 7): 1,
        (9, 26, 9): 1,
    }
    assert bag(jaccard_components(docs_df)) == expected | {
        (None, 1, None): 1,
        (3, 0, 3): 1,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df) == {
        (*row, 1, None, 3): 1 for row in rows if row[0] != 8
    }


def test_empty_table(frame):
    assert jaccard_components(frame(DOCS_SCHEMA)).collect() == []


def test_block_with_too_many_patterns_is_split_in_half(monkeypatch):
    monkeypatch.setattr(shingle_matrix, "_PATTERN_BITS", 5)
    texts = [
        " ".join(f"w{word}" for word in range(256) if word >> bit & 1)
        for bit in range(8)
    ]
    parts = list(
        shingle_matrix.ShingleMatrix(1, 80).ask(
            pa.record_batch({"doc_id": range(8), "text": texts})
        )
    )
    assert [block.doc_ids for _, block in parts] == [[0, 1, 2, 3], [4, 5, 6, 7]]
    assert all(np.max(requests["pattern"]) < 32 for requests, _ in parts)
