"""Repairs of text lake tables. The damaged lines here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemover.lake import queries, repair
from lakemover.lake.quarantine import REASON_COLUMN
from tests.support import assert_matches_sql, bag, read_library_sql


@pytest.fixture
def targets(lake):
    return lake.database("db").create().table("t"), lake.quarantine(
        "db"
    ).create().table("t")


@pytest.fixture
def lines(frame):
    def make_lines_df(*texts):
        return frame(
            "file_name string, line_no long, line string",
            *[("f", *line) for line in enumerate(texts, 1)],
        )

    return make_lines_df


@pytest.mark.parametrize("block_lines", [1, 3, 10, 10_000])
def test_reassemble_records_matches_sequential_read(frame, block_lines):
    rng = random.Random(block_lines)
    rows = []
    records = []
    for file_name, start_probability in [("dense", 0.8), ("sparse", 0.1), ("none", 0)]:
        for index, line_no in enumerate(sorted(rng.sample(range(-20, 200), 120))):
            line = (
                f"start {line_no}"
                if rng.random() < start_probability
                else rng.choice(["", f" more {line_no}"])
            )
            rows.append((file_name, line_no, line))
            if index == 0 or line.startswith("start"):
                records.append((file_name, line_no, []))
            records[-1][2].append(line)
    rng.shuffle(rows)

    source_df = frame("file_name string, line_no long, line string", *rows)
    reassembled_df = repair.reassemble_records(
        source_df, F.col("line").startswith("start"), block_lines
    )
    assert bag(reassembled_df) == {
        (name, first_line_no, len(parts), "\n".join(parts)): 1
        for name, first_line_no, parts in records
    }


def test_incomplete_records_are_quarantined(lines, targets):
    assert repair.repair_broken_records(
        lines("1,a", "b,c", "2,cut"), ",", 3, *targets
    ) == (1, 1)
    assert bag(targets[0].read()) == {("f", 1, 2, "1,a\nb,c"): 1}
    assert bag(targets[1].read()) == {("f", 3, 1, "2,cut", "2 fields instead of 3"): 1}


def test_short_lines_are_quarantined_and_long_lines_realigned(lines, targets):
    schema = StructType.fromDDL("note string, n int")
    assert repair.realign_fields(
        lines("a,b,,1", "c,2", "d"), schema, ",", "note", *targets
    ) == (2, 1)
    assert bag(targets[0].read()) == {
        ("f", 1, "a,b,", 1, True): 1,
        ("f", 2, "c", 2, False): 1,
    }
    assert bag(targets[1].read()) == {("f", 3, "d", "1 fields instead of 2"): 1}


def test_conversion_records_quarantine_reason_per_line(lines, targets):
    source_df = lines("1,2024-02-29", "null,", "2,2023-02-29", "3")
    assert repair.convert_to_native(
        source_df, StructType.fromDDL("id long, day date"), ",", ["id"], *targets
    ) == (1, 3)
    assert dict(targets[1].read().select("line_no", REASON_COLUMN).collect()) == {
        2: "id is null",
        3: "day is not a valid date",
        4: "1 fields instead of 2",
    }


def test_monthly_partitions_contain_all_postings(spark, data_dir):
    partitions_df = queries.load_partitioned_by_month(spark, data_dir)
    assert_matches_sql(
        partitions_df.drop("file_count"),
        read_library_sql("lake/monthly_totals"),
        data_dir,
    )
    assert partitions_df.filter("file_count < 1").isEmpty()
