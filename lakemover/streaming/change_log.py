"""Apply a change data capture (CDC) log of inserts, updates and deletes to a keyed managed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.functions.sql_text import named
from lakemover.streaming.appending import TableStream
from lakemover.streaming.merging import MergedTable
from lakemover.tables import Namespace

BUCKET_COLUMN = "key_bucket"


class _KeyedTable(MergedTable):
    """A hash-bucketed table where bucket `n` holds live rows and hidden bucket `-1 - n` holds its tombstones."""

    def rewritten_with(self, partition: str) -> list[str]:
        return [partition, str(-1 - int(partition))]

    def is_visible(self, partition: str) -> bool:
        return int(partition) >= 0


def apply_change_log(
    changes_df: DataFrame,
    namespace: Namespace,
    table_name: str,
    key_cols: Sequence[str],
    sequence_cols: Sequence[str],
    operation_col: str = "operation",
    buckets: int = 256,
    every: str | None = None,
) -> TableStream:
    """Start applying a CDC stream to a table with the same columns, minus `operation_col` and plus `key_bucket`.

    For each key, the latest change by `sequence_cols` wins, regardless of arrival order or duplicates.
    A `delete` removes the row and leaves a tombstone so that older changes cannot restore it. Any other
    operation upserts the full row.

    Each batch rewrites the hash buckets of its changed keys, so use many buckets and a long trigger
    interval for large tables. The bucket count must not change between restarts.
    """
    data_cols = [name for name in changes_df.columns if name != operation_col]
    bucket = F.pmod(F.hash(*map(named, key_cols)), F.lit(buckets))

    def get_latest_records(df: DataFrame) -> DataFrame:
        # Partial aggregation reduces a hot key within each task; a window would shuffle all its rows to one task.
        latest_record = F.max_by(
            F.struct("*"), F.struct(*map(named, sequence_cols))
        ).alias("deciding")
        return (
            df.groupBy(F.struct(*map(named, key_cols)).alias("key"))
            .agg(latest_record)
            .select("deciding.*")
        )

    def assign_buckets(batch_df: DataFrame) -> DataFrame:
        target_bucket = F.when(named(operation_col) == "delete", -1 - bucket).otherwise(
            bucket
        )
        return batch_df.select(
            *map(named, data_cols), target_bucket.alias(BUCKET_COLUMN)
        )

    return _KeyedTable(
        namespace, table_name, assign_buckets(changes_df).schema, get_latest_records
    ).start(changes_df.writeStream, assign_buckets, every)
