"""Profile how evenly a column would distribute rows across parallel readers or warehouse nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.sql_text import named, quote_identifier
from lakemover.operators.frames import create_local_dataframe, aggregate_metric_sets
from lakemover.operators.sketches import group_by_partition_bucket
from lakemover.sources.key_ranges import equal_width_starts

# Sketch sizes that keep rank and count errors within about 0.1% of the row count.
_QUANTILE_SKETCH_SIZE = 4096
_MAX_TRACKED_VALUES = 3000

_RANGE_COLUMNS = "split_column string, range_no int, lower_bound long, upper_bound long, row_count long"


def plan_equal_width_splits(
    df: DataFrame, columns: Sequence[str], num_readers: int = 16
) -> DataFrame:
    """Count the rows each reader would get from equal-width key ranges. Null keys go to range -1.

    One scan finds each integer column's min and max, and a second counts the rows in each range.
    """
    bounds = df.agg(
        *[F.array(F.min(named(name)), F.max(named(name))) for name in columns]
    ).first()
    ranges, range_exprs = [], []
    for name, (min_key, max_key) in zip(columns, bounds):
        starts = (
            [] if min_key is None else equal_width_starts(min_key, max_key, num_readers)
        )
        ends = [start - 1 for start in starts[1:]] + [max_key]
        ranges += [
            (name, i, start, end, 0) for i, (start, end) in enumerate(zip(starts, ends))
        ]
        range_exprs.append(
            F.struct(
                F.lit(name).alias("split_column"),
                _range_index_expr(name, starts).alias("range_no"),
            )
        )

    grouped = df.select(F.inline(F.array(range_exprs))).groupBy(
        "split_column", "range_no"
    )
    counts_df = grouped.agg(F.count(F.lit(1)).alias("row_count"))
    return (
        create_local_dataframe(df.sparkSession, ranges, _RANGE_COLUMNS)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy("split_column", "range_no")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("lower_bound", "upper_bound", "row_count")
            ]
        )
    )


def plan_balanced_splits(
    df: DataFrame, columns: Sequence[str], num_readers: int = 16
) -> DataFrame:
    """Return `(split_column, boundary_no, boundary)` quantiles that give readers roughly equal row counts.

    The sketch stores 64-bit integers, so every boundary is an actual key value, even for very large keys.
    """
    sketches_df = group_by_partition_bucket(df).agg(
        *[
            F.kll_sketch_agg_bigint(named(name), _QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        ]
    )
    merge_exprs = {
        name: {"sketch": F.kll_merge_agg_bigint(named(name), _QUANTILE_SKETCH_SIZE)}
        for name in columns
    }
    ranks = F.lit([i / num_readers for i in range(1, num_readers)]).cast(
        "array<double>"
    )
    boundaries = F.when(
        F.kll_sketch_get_n_bigint("sketch") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", ranks),
    )
    return (
        aggregate_metric_sets(sketches_df, "split_column", merge_exprs)
        .select(
            "split_column", F.posexplode(boundaries).alias("boundary_no", "boundary")
        )
        .withColumn("boundary_no", F.col("boundary_no") + 1)
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.015
) -> DataFrame:
    """Find values, including null, that occur in roughly `min_fraction` or more of the rows.

    Returns `(column_name, key_value, estimated_rows)`.
    """
    sketches_df = group_by_partition_bucket(df).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.expr(
                f"approx_top_k_accumulate(CAST({quote_identifier(name)} AS STRING), {_MAX_TRACKED_VALUES})"
            ).alias(name)
            for name in columns
        ],
    )

    def build_top_k_metrics(name: str) -> dict[str, Column]:
        merge_sql = (
            f"approx_top_k_combine({quote_identifier(name)}, {_MAX_TRACKED_VALUES})"
        )
        return {
            "top": F.expr(f"approx_top_k_estimate({merge_sql}, {_MAX_TRACKED_VALUES})"),
            "total": F.sum("_rows"),
        }

    # Merging zero sketches raises an error. Group by a constant so an empty table has no group to merge.
    return (
        aggregate_metric_sets(
            sketches_df.groupBy(F.lit("all")),
            "column_name",
            {name: build_top_k_metrics(name) for name in columns},
        )
        .select(
            "column_name", "total", F.inline("top").alias("key_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= min_fraction * F.col("total"))
        .drop("total")
    )


def _range_index_expr(name: str, starts: Sequence[int]) -> Column:
    key = quote_identifier(name)
    when_clauses = " ".join(
        f"WHEN {key} < {start}L THEN {i}" for i, start in enumerate(starts[1:])
    )
    return F.expr(
        f"CASE WHEN {key} IS NULL THEN -1 {when_clauses} ELSE {len(starts) - 1} END"
    )
