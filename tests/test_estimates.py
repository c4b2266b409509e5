"""Test that approximate and heuristic queries stay within their error bounds of a brute-force result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemover.catalog.planning import plan_lanes
from lakemover.catalog.queries import load_lane_plan
from lakemover.profiling import queries as profiling
from lakemover.profiling import splits
from lakemover.reconcile import bags
from lakemover.reconcile import queries as reconcile
from tests.support import assert_matches_sql, bag, run_duckdb_query, read_library_sql


def postings(data_dir, table="postings") -> dict[str, list]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()


def assert_balanced_splits(result, column, values):
    keys = sorted(value for value in values if value is not None)
    boundaries = sorted(
        (row.boundary_no, row.boundary) for row in result if row.split_column == column
    )
    assert [i for i, _ in boundaries] == (list(range(1, 16)) if keys else [])
    assert [boundary for _, boundary in boundaries] == sorted(
        boundary for _, boundary in boundaries
    )
    for i, boundary in boundaries:
        lower_rank = bisect_left(keys, boundary)
        upper_rank = bisect_right(keys, boundary)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (i / 16 + 0.005) * len(keys) + 1
            and upper_rank >= (i / 16 - 0.005) * len(keys) - 1
        )


def assert_hot_key_estimates(result, column, values):
    counts = Counter(value if value is None else str(value) for value in values)
    estimates = {
        row.key_value: row.estimated_rows for row in result if row.column_name == column
    }
    assert {
        value for value, count in counts.items() if count >= 0.02 * len(values)
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= 0.01 * len(values) and abs(
            estimate - counts[value]
        ) <= 0.005 * len(values)


def assert_distinct_estimates(result, source, target):
    assert [row.column_name for row in result] == list(source)
    for name, source_nulls, target_nulls, *estimates in result:
        assert (source_nulls, target_nulls) == (
            source[name].count(None),
            target[name].count(None),
        )
        for estimate, values in zip(
            estimates, (source[name], target[name], source[name] + target[name])
        ):
            exact_count = len(set(values) - {None})
            assert estimate == (
                pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0
            )


def test_balanced_splits(spark, data_dir):
    result = profiling.approx_balanced_splits(spark, data_dir).collect()
    for column in ("posting_id", "account_id"):
        assert_balanced_splits(result, column, postings(data_dir)[column])


def test_hot_keys(spark, data_dir):
    result = profiling.approx_hot_split_keys(spark, data_dir).collect()
    for column in ("account_id", "booked_on", "channel"):
        assert_hot_key_estimates(result, column, postings(data_dir)[column])


def test_distinct_counts(spark, data_dir):
    result = reconcile.approx_distinct_reconcile(spark, data_dir).collect()
    assert_distinct_estimates(
        result, postings(data_dir), postings(data_dir, "managed_postings")
    )


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    key_expr = "CASE WHEN id < 9000 THEN NULL WHEN id % 3 = 0 THEN 7 WHEN id % 32 = 1 THEN -1 ELSE id + (1L << 60) END"
    df = spark.range(300_000, numPartitions=300).select(
        "id", F.expr(key_expr).alias("key")
    )
    values = df.toArrow().to_pydict()
    boundaries = splits.plan_balanced_splits(df, df.columns).collect()
    hot_keys = splits.find_hot_keys(df, df.columns).collect()
    for column in df.columns:
        assert_balanced_splits(boundaries, column, values[column])
        assert_hot_key_estimates(hot_keys, column, values[column])
    target_df = df.filter("id < 100000").withColumn("id", -F.col("id"))
    assert_distinct_estimates(
        bags.compare_sketches(df, target_df).collect(),
        values,
        target_df.toArrow().to_pydict(),
    )


def test_sampled_row_check_is_uniform_deterministic_and_exact(spark, data_dir):
    rows_by_id = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(("postings", "managed_postings")):
        for row in zip(*postings(data_dir, table).values()):
            rows_by_id[row[0]][side][row] += 1
    ids = sorted(rows_by_id.keys() - {None})

    result = bag(reconcile.sampled_row_check(spark, data_dir))
    assert result == bag(reconcile.sampled_row_check(spark, data_dir))
    sampled = {row[0]: rows_by_id[row[0]] for row in result}
    assert result == {
        (key, source.total(), target.total(), source == target): 1
        for key, (source, target) in sampled.items()
    }
    for id_range in (
        ids,
        *(ids[len(ids) * i // 4 : len(ids) * (i + 1) // 4] for i in range(4)),
    ):
        assert (
            abs(len(sampled.keys() & id_range) - 0.05 * len(id_range))
            <= 5 * math.sqrt(0.05 * len(id_range)) + 1
        )
    assert None not in sampled


def test_fingerprints_flag_exactly_the_mismatched_days(spark, data_dir):
    daily_df = reconcile.reconcile_daily_fingerprints(spark, data_dir)
    statuses_df = daily_df.drop("source_fingerprint", "target_fingerprint")
    assert_matches_sql(
        statuses_df, read_library_sql("reconcile/daily_statuses"), data_dir
    )
    for row in daily_df.collect():
        assert len(row.source_fingerprint or "") == (64 if row.source_rows else 0)
        assert len(row.target_fingerprint or "") == (64 if row.target_rows else 0)


def test_fingerprint_pruning_matches_full_row_comparison(spark, data_dir):
    dfs = [
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ("postings", "managed_postings")
    ]
    assert bag(bags.find_row_differences(*dfs, day="booked_on")) == bag(
        bags.find_row_differences(*dfs)
    )


def assert_valid_lanes(plan):
    total_bytes = sum(row.size_bytes for row in plan)
    max_bytes = max((row.size_bytes for row in plan), default=0)
    assert {row.lane for row in plan} <= set(range(1, 17))
    for lane in {row.lane for row in plan}:
        tables = sorted(
            (row for row in plan if row.lane == lane),
            key=lambda row: (-row.size_bytes, *row[:2]),
        )
        assert [row.lane_position for row in tables] == list(range(1, len(tables) + 1))
        assert {row.lane_bytes for row in tables} == {
            sum(row.size_bytes for row in tables)
        }
        assert 16 * (tables[0].lane_bytes - max_bytes) <= total_bytes


def test_lanes_cover_all_base_tables_and_are_balanced_and_ordered(spark, data_dir):
    plan = load_lane_plan(spark, data_dir).collect()
    assert Counter(row[:3] for row in plan) == bag(
        run_duckdb_query(read_library_sql("catalog/base_table_sizes"), data_dir)
    )
    assert_valid_lanes(plan)


@pytest.mark.parametrize("size", ["7L", "id", "1000000000 DIV (id + 1)"])
def test_max_lane_size_is_near_optimal_for_many_tables(spark, size):
    column_exprs = [
        "'db' AS database_name",
        "STRING(id) AS table_name",
        "'T' AS table_kind",
    ]
    plan = plan_lanes(
        spark.range(3003).selectExpr(*column_exprs, f"{size} AS size_bytes")
    ).collect()
    assert_valid_lanes(plan)
    sizes = [row.size_bytes for row in plan]
    assert len(plan) == 3003 and max(row.lane_bytes for row in plan) <= 1.1 * max(
        sum(sizes) / 16, *sizes
    )
