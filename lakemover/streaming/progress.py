"""Streaming statistics on load attempts by database, stage and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.functions.aggregates import sum_or_zero
from lakemover.lake.loading import with_month
from lakemover.streaming.appending import TableStream
from lakemover.streaming.merging import MergedTable
from lakemover.tables import Namespace

_GROUP_KEYS = ["database_name", "stage", "load_day"]
_SUM_COLUMNS = ["attempt_count", "ok_count", "failed_count", "rows_moved"]

# Attempt IDs are never evicted, so keep the state on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stateful_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session with a RocksDB state store for the history stream, leaving the caller's config unchanged.

    The number of state partitions defaults to one per core and is fixed when a stream first starts.
    """
    session = spark.newSession()
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": state_partitions
        or spark.sparkContext.defaultParallelism,
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone"),
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def deduplicate_attempts(history_df: DataFrame) -> DataFrame:
    """Emit each attempt once, in the batch where it first appears. Requires update output mode.

    There is no watermark, so duplicates may arrive arbitrarily far apart and late attempts are never dropped.
    This uses an aggregation because `dropDuplicates` would shuffle every copy of an attempt to one task.
    """
    timestamped_df = history_df.withColumn("batch_time", F.current_timestamp())
    attempts_df = timestamped_df.groupBy("attempt_id").agg(
        F.first(
            F.struct("database_name", "stage", "status", "started_at", "row_count")
        ).alias("attempt"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
    )
    return attempts_df.filter(F.col("first_seen") == F.col("last_seen")).select(
        "attempt.*"
    )


def compute_daily_stats(attempts_df: DataFrame) -> DataFrame:
    """Count attempts, successes, failures and rows moved per database, stage and day."""
    is_ok = F.col("status") == "ok"
    return attempts_df.groupBy(
        "database_name", "stage", F.col("started_at").cast("date").alias("load_day")
    ).agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.count_if(is_ok).alias("ok_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        sum_or_zero(F.when(is_ok, F.col("row_count"))).alias("rows_moved"),
        F.max("started_at").alias("last_started_at"),
    )


def start_daily_stats_stream(
    history_df: DataFrame,
    namespace: Namespace,
    table_name: str,
    every: str | None = None,
) -> TableStream:
    """Start a stream that maintains the output of `compute_daily_stats` in a table partitioned by `load_month`.

    Each batch merges the statistics for its new attempts into the affected months. Replaying a batch
    has no effect.
    """

    def compute_batch_stats(attempts_df: DataFrame) -> DataFrame:
        return with_month(compute_daily_stats(attempts_df), "load_day", "load_month")

    def merge_stats(stats_df: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in _SUM_COLUMNS]
        return stats_df.groupBy(*_GROUP_KEYS, "load_month").agg(
            *sums, F.max("last_started_at").alias("last_started_at")
        )

    new_attempts_df = deduplicate_attempts(history_df)
    table = MergedTable(
        namespace, table_name, compute_batch_stats(new_attempts_df).schema, merge_stats
    )
    return table.start(
        new_attempts_df.writeStream.outputMode("update"), compute_batch_stats, every
    )
