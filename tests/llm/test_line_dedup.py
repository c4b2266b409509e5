"""Test the suffix array against a naive sort, and line deduplication against a brute-force search of all runs."""

from __future__ import annotations

import os
import random

import pytest

from lakemover.llm.line_dedup import remove_repeated_lines
from lakemover.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    TextGenerator,
    index_by_id,
    split_words,
)
from tests.support import bag, physical_plan, session_settings


def brute_force(docs, min_lines, min_chars):
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        non_blank, removed = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[i] for i in non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed |= set(range(non_blank[start], non_blank[end - 1] + 1))
                seen.add(run)
        results[
            doc_id,
            text
            and "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        ] = 1
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark, frame):
    rng = random.Random(1)
    binary = [rng.randrange(2) for _ in range(150)]
    sequences = [
        binary,
        binary[20:90],
        binary[:100] + [5] + binary[101:],
        [7] * 70,
        [7] * 8,
        [1, -2] * 16,
        [3],
        [0, 3],
    ]
    suffixes = sorted(
        (ids[offset:], seq_id, offset)
        for seq_id, ids in enumerate(sequences)
        for offset in range(len(ids))
    )
    expected = {
        (
            seq_id,
            offset,
            rank,
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        ): 1
        for rank, (suffix, seq_id, offset) in enumerate(suffixes)
    }
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (
            bag(
                build_suffix_array(
                    frame("sequence long, ids array<long>", *enumerate(sequences))
                )
            )
            == expected
        )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 20), (5, 10**6)])
def test_repeated_run_removal_matches_brute_force(spark, frame, min_lines, min_chars):
    generator = TextGenerator(min_lines)
    line_pool = [
        "",
        " ",
        "}",
        "end",
        "0",
        "1",
        *[generator.text(generator.randint(1, 4)) for _ in range(25)],
    ]
    texts = [
        "\n".join(
            generator.choice([*line_pool, generator.text(3)])
            for _ in range(generator.randint(1, 25))
        )
        for _ in range(40)
    ]
    texts += [
        texts[0],
        f"{generator.text(2)}\n{texts[1]}\n{texts[1]}",
        "x\n" * 12,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = list(zip(generator.sample(range(-99, 99), len(texts)), texts))
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result_df = remove_repeated_lines(
            frame(DOCS_SCHEMA, *docs).repartition(3), min_lines, min_chars
        )
        assert bag(result_df.drop("removed_runs")) == brute_force(
            docs, min_lines, min_chars
        )
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_reports_long_run_as_single_span_with_source(frame):
    lines = [f"line {i}" for i in range(20_000)]
    docs_df = frame(
        DOCS_SCHEMA,
        (1, "\n".join(["first", *lines])),
        (2, "\n".join(["a", "", "b", *lines[5:], "last"])),
    )
    result = index_by_id(remove_repeated_lines(docs_df))
    assert result[1].removed_runs == [] and result[2].text == "a\n\nb\nlast"
    assert result[2].removed_runs == [(3, 19_998, 1, 6)]


def test_removes_isolated_short_duplicate_lines(frame):
    docs = [(i, f"Home\nstory {i}\n\nShare this") for i in range(4)]
    assert bag(
        remove_repeated_lines(frame(DOCS_SCHEMA, *docs)).drop("removed_runs")
    ) == brute_force(docs, 1, 0)


def test_null_and_duplicate_ids_and_column_name_collisions(frame):
    line = "a line that is long enough alone"
    rows = [
        (None, line),
        (4, line),
        (4, line),
        (5, f"{line}\nown"),
        (5, f"{line}\nown"),
        (5, "another"),
        (6, None),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, runs int, version int, removed_lines string",
        *[(*row, 1, None, "x") for row in rows],
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_runs"]
    assert bag(result_df.drop("removed_runs", "version")) == {
        (None, line, 1, 0): 1,
        (4, line, 1, 0): 2,
        (5, "own", 1, 1): 2,
        (5, "another", 1, 0): 1,
        (6, None, 1, 0): 1,
    }


def test_empty_table(frame):
    assert remove_repeated_lines(frame(DOCS_SCHEMA)).collect() == []
