"""Append a stream to a catalog table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakemover import storage
from lakemover.errors import TableExists
from lakemover.functions.aggregates import exact_decimal_sum
from lakemover.functions.sql_text import named
from lakemover.tables import Namespace, Parquet, StoredFiles, Table
from lakemover.tables.formats import column_list


class TableStream(NamedTuple):
    """A running streaming query and its target tables."""

    query: StreamingQuery
    tables: Sequence[Table]

    def refresh(self) -> None:
        """Refresh the target tables so the session sees newly written files."""
        for table in self.tables:
            table.refresh()


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str,
    bytes_per_batch: str | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder in micro-batches of about `bytes_per_batch` (e.g. "50g")."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    ).parquet(landing_path)


def append_stream(
    df: DataFrame, namespace: Namespace, table_name: str, every: str | None = None
) -> TableStream:
    """Start appending all rows of a stream, including late and duplicate rows, to a Parquet table.

    Spark's file sink logs the files of each committed batch and readers see only those files, so a
    batch replayed after a restart is neither lost nor duplicated. `every` is the trigger interval
    (e.g. "1 minute"). If it is omitted, the stream processes the available data and stops.
    """
    stream_root = register_streaming_table(namespace, table_name, df.schema)
    writer = df.writeStream.format("parquet").option("compression", Parquet.compression)
    return TableStream(
        configure_stream_writer(writer, stream_root, every).start(
            storage.join_path(stream_root, "rows")
        ),
        [namespace.table(table_name)],
    )


def get_stream_root(namespace: Namespace, table_name: str) -> str:
    """Return the folder that holds a streaming table's data (`rows`) and checkpoint (`progress`).

    Unlike a batch table's path, this one is deterministic, so a restart can find it without the catalog.
    """
    return storage.join_path(
        namespace.home, "streams", f"table-{namespace.table(table_name).name}"
    )


def register_streaming_table(
    namespace: Namespace, table_name: str, schema: StructType, **layout
) -> str:
    """Register a table over the stream's data folder and return the stream root. `layout` is passed to `StoredFiles`."""
    spark = namespace.spark
    target = namespace.create().table(table_name)
    stream_root = get_stream_root(namespace, table_name)
    data_path = storage.qualify_path(spark, storage.join_path(stream_root, "rows"))
    if not target.exists():
        storage.make_folder(spark, data_path)
        target.point_at(StoredFiles(data_path, column_list(schema), **layout))
    elif storage.qualify_path(spark, target.files().location) != data_path:
        raise TableExists(
            f"{target.database}.{target.name} exists and was not written by this stream"
        )
    return stream_root


def configure_stream_writer(
    writer: DataStreamWriter, stream_root: str, every: str | None
) -> DataStreamWriter:
    """Set the writer's trigger and its checkpoint location under `stream_root`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option(
        "checkpointLocation", storage.join_path(stream_root, "progress")
    ).trigger(**trigger)


def await_streams(streams: Collection[TableStream]) -> None:
    """Wait for the streams to terminate, stopping all if one fails, then refresh their tables."""
    try:
        for stream in streams:
            stream.query.awaitTermination()
    finally:
        for stream in streams:
            stream.query.stop()
            stream.refresh()


def compute_daily_totals(
    df: DataFrame, date_col: str, key_col: str, amount_col: str
) -> DataFrame:
    """Return `(<date_col>, row_count, distinct_ids, <amount_col>_total)` for reconciliation with the source."""
    return df.groupBy(named(date_col)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(named(key_col)).alias("distinct_ids"),
        exact_decimal_sum(named(amount_col), df.schema[amount_col].dataType).alias(
            f"{amount_col}_total"
        ),
    )
