"""Row indexes, prefix sums and lag, avoiding windows that would move an entire group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemover.operators.frames import stage
from lakemover.operators.joins import get_shuffle_partitions

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index sorted by `order_by`, which must have no ties between distinct rows.

    The range-partitioned sort distributes rows evenly; only one count per partition is collected to the driver.
    """
    indexed_df = stage(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    ).rows
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_exclusive_prefix_sum(
    indexed_df: DataFrame, value: Column, output_col: str, row_count: int
) -> DataFrame:
    """Add the sum of `value` over all preceding rows. Expects `row_count` rows indexed by `with_row_index`."""
    block_count = 4 * get_shuffle_partitions(indexed_df.sparkSession)
    blocks_df = indexed_df.withColumn(
        "_block", F.floor(F.col("position") * block_count / max(row_count, 1))
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    # The unpartitioned window and the broadcast are safe because they handle only one row per block.
    offsets_df = blocks_df.groupBy("_block").agg(
        F.sum(F.sum(value)).over(preceding.orderBy("_block")).alias("_before")
    )
    partial_sums = [
        F.col("_before"),
        F.sum(value).over(preceding.partitionBy("_block").orderBy("position")),
    ]
    prefix_sum = F.coalesce(partial_sums[0] + partial_sums[1], *partial_sums, F.lit(0))
    return blocks_df.join(F.broadcast(offsets_df), "_block").select(
        *indexed_df.columns, prefix_sum.alias(output_col)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value_col` within each group of non-null `keys`, or null for the first row.

    Implements `lag` as a self-join on consecutive row indexes, so a large group can span many tasks.
    """
    indexed_df = with_row_index(df, [*keys, *order_by], "_position")
    lag_df = indexed_df.select(
        (F.col("_position") + 1).alias("_position"),
        *keys,
        F.col(value_col).alias(output_col),
    )
    return indexed_df.join(lag_df, ["_position", *keys], "left").select(
        *df.columns, output_col
    )
