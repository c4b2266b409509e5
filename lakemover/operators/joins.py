"""Skew-resistant many-to-one joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.functions.sql_text import named

# A key is hot if it has at least this many rows and exceeds half the average shuffle partition's row count.
HOT_KEY_ROWS = 1000

# Salt buckets hash to arbitrary partitions, so many small buckets are needed to balance the load.
_MIN_SALTS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the larger of a DataFrame's total input size and its estimated output size.

    The output estimate is not an upper bound: it scales by column type, so it underestimates strings and arrays.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sizes = [
        int(str(node.stats().sizeInBytes()))
        for node in (plan, *map(leaves.apply, range(leaves.size())))
    ]
    return max(sizes[0], sum(sizes[1:]))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's `input_bytes` are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key. Join key types must match on both sides.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys are detected
    by scanning only the key columns, and a single salted join distributes their rows across all tasks.
    AQE alone would not split a hot key when an aggregation on the join key precedes or follows the join.
    If `may_broadcast` is False, neither side is broadcast, regardless of Spark's size estimates.
    """
    join_keys = list(join_keys)
    if not may_broadcast:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    key_hash = F.xxhash64(*map(named, join_keys))
    hot_keys = _group_hot_keys_by_salt_count(df.select(key_hash.alias("key")))
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)

    salt_count_cases = [
        F.when(key_hash.isin(hashes), salt_count)
        for salt_count, hashes in hot_keys.items()
    ]
    salt_count = F.coalesce(*salt_count_cases, F.lit(1))
    # The salt must be deterministic across task retries, so it cannot be random or depend on row order.
    hashable_cols = [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode_outer(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
) -> DataFrame:
    """Add group aggregates to each row, like a window over non-null `keys`, without moving a group to one task.

    Rows are salted by the `spread_by` columns, and aggregates are replicated only to the salts present in each group.
    `transform_groups` may add columns to the aggregated groups or filter them. Filtering out a group drops its rows.
    """
    salt_count = F.lit(get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), salt_count).cast("int")
    )
    groups_df = transform_groups(
        salted_df.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"), *aggregates)
    )
    return salted_df.join(
        groups_df.withColumn("_salt", F.explode_outer("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def _group_hot_keys_by_salt_count(keys_df: DataFrame) -> dict[int, list[int]]:
    """Return hot keys grouped by salt count (a power of two). There are at most two per shuffle partition."""
    max_hot_keys = 2 * get_shuffle_partitions(keys_df.sparkSession)
    key_counts = dict(
        keys_df.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    total_rows = key_counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key, row_count in key_counts.items():
        if row_count * max_hot_keys > total_rows and row_count >= HOT_KEY_ROWS:
            salt_count = min(
                row_count, max(_MIN_SALTS, 4 * max_hot_keys * row_count // total_rows)
            )
            hot_keys[1 << salt_count.bit_length() - 1].append(key)
    return hot_keys
