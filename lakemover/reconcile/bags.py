"""Reconcile tables without a unique key. Duplicates count, equality is null-safe, and strings match exactly.

Source and target are unioned and aggregated rather than joined, so duplicate rows and hot keys
are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.aggregates import exact_decimal_sum, sum_or_zero
from lakemover.functions.json_values import to_json_if_nested
from lakemover.functions.predicates import is_in
from lakemover.functions.sql_text import named
from lakemover.operators.fingerprints import compute_group_fingerprints
from lakemover.operators.frames import aggregate_metric_sets
from lakemover.operators.sketches import group_by_partition_bucket

_IN_SOURCE = "_in_source"
_SAMPLE_BUCKETS = 1_000_000

# 2^14 registers give distinct counts a standard error below 1%.
_SKETCH_BITS = 14


def find_row_differences(
    source_df: DataFrame, target_df: DataFrame, day: str | None = None
) -> DataFrame:
    """Return each distinct row whose occurrence count differs between source and target, with both counts.

    If the date column `day` is given, a first scan compares daily fingerprints and only rows from mismatched
    days are shuffled. Shuffle size then scales with the mismatches rather than with the table.
    """
    row_filter = F.lit(True)
    if day:
        row_filter = is_in(
            source_df.schema[day],
            find_mismatched_days(
                compare_by_fingerprint(source_df, target_df, [day]), day
            ),
        )
    return _copies(source_df, target_df, row_filter).filter(
        F.col("source_copies") != F.col("target_copies")
    )


def compare_control_totals(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compare source and target row counts and exact decimal sums of `amount_col` for each group."""
    in_source = F.col(_IN_SOURCE)
    amount_type = source_df.schema[amount_col].dataType
    totals_df = (
        _union_source_and_target(source_df, target_df)
        .groupBy(*map(named, keys))
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("target_rows"),
            exact_decimal_sum(F.when(in_source, named(amount_col)), amount_type).alias(
                "source_total"
            ),
            exact_decimal_sum(F.when(~in_source, named(amount_col)), amount_type).alias(
                "target_total"
            ),
        )
    )
    diff = F.col("target_total") - F.col("source_total")
    return totals_df.withColumns(
        {
            "total_gap": diff,
            "agrees": (F.col("source_rows") == F.col("target_rows")) & (diff == 0),
        }
    )


def compare_by_fingerprint(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare source and target fingerprints per group (e.g. per day) without shuffling raw rows."""
    return compare_fingerprints(
        compute_group_fingerprints(source_df, keys),
        compute_group_fingerprints(target_df, keys, source_df.columns),
        keys,
    )


def compare_fingerprints(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two `compute_group_fingerprints` results. A group's status is match, mismatch, missing or extra."""
    side_filters = {"source": F.col(_IN_SOURCE), "target": ~F.col(_IN_SOURCE)}
    count_exprs = [
        sum_or_zero(F.when(condition, F.col("row_count"))).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    ]
    fingerprint_exprs = [
        F.max(F.when(condition, F.col("fingerprint"))).alias(f"{side}_fingerprint")
        for side, condition in side_filters.items()
    ]
    status = (
        F.when(F.col("source_fingerprint") == F.col("target_fingerprint"), "match")
        .when(F.col("target_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .otherwise("mismatch")
    )
    return (
        _union_source_and_target(source_df, target_df)
        .groupBy(*map(named, keys))
        .agg(*count_exprs, *fingerprint_exprs)
        .withColumn("status", status)
    )


def find_mismatched_days(comparison_df: DataFrame, day: str) -> list[str | None]:
    """Return the days with mismatched fingerprints as strings. The collect is bounded by the date range."""
    return [
        value
        for (value,) in comparison_df.filter("status != 'match'")
        .select(named(day).cast("string"))
        .collect()
    ]


def compare_sample(
    source_df: DataFrame, target_df: DataFrame, key: str, fraction: float = 0.05
) -> DataFrame:
    """Compare all rows for a sample of keys. Hash-based sampling picks the same keys on both sides and on reruns."""
    is_sampled = named(key).isNotNull() & (
        F.pmod(F.xxhash64(named(key)), _SAMPLE_BUCKETS) < fraction * _SAMPLE_BUCKETS
    )
    return (
        _copies(source_df, target_df, is_sampled)
        .groupBy(named(key))
        .agg(
            F.sum("source_copies").alias("source_rows"),
            F.sum("target_copies").alias("target_rows"),
            F.bool_and(F.col("source_copies") == F.col("target_copies")).alias(
                "is_equal"
            ),
        )
    )


def compare_sketches(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count in source and target.

    Also estimates the distinct count of their union. If that exceeds both individual estimates,
    each side has values that the other lacks.
    """

    def build_sketches(df: DataFrame) -> DataFrame:
        def summarize_column(name: str) -> Column:
            hashed = F.when(
                named(name).isNotNull(), F.xxhash64(to_json_if_nested(df.schema[name]))
            )
            sketch = F.hll_sketch_agg(hashed, _SKETCH_BITS)
            return F.struct(
                F.count_if(named(name).isNull()).alias("nulls"), sketch.alias("sketch")
            ).alias(name)

        return group_by_partition_bucket(df).agg(
            *map(summarize_column, source_df.columns)
        )

    def build_comparison_metrics(name: str) -> dict[str, Column]:
        summary = named(name)
        source_summary = F.when(F.col(_IN_SOURCE), summary)
        target_summary = F.when(~F.col(_IN_SOURCE), summary)
        return {
            "source_nulls": sum_or_zero(source_summary["nulls"]),
            "target_nulls": sum_or_zero(target_summary["nulls"]),
            "source_distinct": F.hll_sketch_estimate(
                F.hll_union_agg(source_summary["sketch"], True)
            ),
            "target_distinct": F.hll_sketch_estimate(
                F.hll_union_agg(target_summary["sketch"], True)
            ),
            "combined_distinct": F.hll_sketch_estimate(
                F.hll_union_agg(summary["sketch"], True)
            ),
        }

    sketches_df = _union_source_and_target(
        build_sketches(source_df), build_sketches(target_df)
    )
    return aggregate_metric_sets(
        sketches_df,
        "column_name",
        {name: build_comparison_metrics(name) for name in source_df.columns},
    )


def _union_source_and_target(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union both tables on the source's columns, adding a flag that marks source rows."""
    aligned_target_df = target_df.select(*map(named, source_df.columns))
    return source_df.withColumn(_IN_SOURCE, F.lit(True)).unionByName(
        aligned_target_df.withColumn(_IN_SOURCE, F.lit(False))
    )


def _copies(source_df: DataFrame, target_df: DataFrame, condition: Column) -> DataFrame:
    return (
        _union_source_and_target(source_df, target_df)
        .filter(condition)
        .groupBy(*map(named, source_df.columns))
        .agg(
            F.count_if(_IN_SOURCE).alias("source_copies"),
            F.count_if(~F.col(_IN_SOURCE)).alias("target_copies"),
        )
    )
