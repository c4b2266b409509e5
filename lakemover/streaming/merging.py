"""Merge micro-batches into a partitioned table with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from lakemover import storage
from lakemover.functions.sql_text import named
from lakemover.operators.frames import stage
from lakemover.streaming.appending import (
    TableStream,
    register_streaming_table,
    configure_stream_writer,
)
from lakemover.tables import Namespace, Parquet
from lakemover.tables.partitions import list_partitions


class MergedTable:
    """A streaming merge target, partitioned by its last column, which must not be null.

    Each batch applies `combine` to its own rows and those of the affected partitions, and writes the result
    to a new folder. It then commits a version manifest listing every partition's path, and only then
    updates the catalog. A batch that already has a manifest is not merged again.
    """

    def __init__(
        self,
        schema: Namespace,
        name: str,
        columns: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = schema.spark
        self._table = schema.table(name)
        self._combine = combine
        self._columns = columns
        self._key = columns.names[-1]
        self._home = register_streaming_table(
            schema, name, columns, partition_by=self._key, partitions={}
        )
        self._versions = storage.join_path(self._home, "versions")
        batch_ids = [
            int(filename)
            for filename in storage.list_names(self._spark, self._versions)
            if filename.isdigit()
        ]
        self._batch_id = max(batch_ids, default=-1)
        self._partitions = {}
        if batch_ids:
            manifest_json = storage.read_text(
                self._spark, storage.join_path(self._versions, str(self._batch_id))
            )
            self._switch_to(json.loads(manifest_json))
        self._replaced: list[str] = []

    def start(
        self,
        writer: DataStreamWriter,
        transform: Callable[[DataFrame], DataFrame],
        every: str | None,
    ):
        """Start a stream that applies `transform` to each batch and merges the result."""
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.merge(transform(batch_df), batch_id)
        )
        return TableStream(
            configure_stream_writer(writer, self._home, every).start(), [self._table]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch. An already merged batch is still read, since stateful streams must consume every batch."""
        staged = stage(batch_df, touched=F.collect_set(named(self._key).cast("string")))
        if batch_id > self._batch_id and staged.measures["touched"]:
            affected = {
                related
                for value in staged.measures["touched"]
                for related in self.rewritten_with(value)
            }
            stale_paths = [
                path for value, path in self._partitions.items() if value in affected
            ]
            unchanged = {
                value: path
                for value, path in self._partitions.items()
                if value not in affected
            }
            manifest = unchanged | self._write(
                self._spark.read.schema(self._columns).parquet(
                    staged.folder, *stale_paths
                )
            )
            storage.write_text(
                self._spark, self._versions, str(batch_id), json.dumps(manifest)
            )
            self._switch_to(manifest)
            # Retain replaced files for one more batch, since in-flight queries may still be reading them.
            for path in self._replaced:
                storage.delete_owned_folder(self._spark, path)
            self._batch_id, self._replaced = batch_id, stale_paths
        staged.discard()

    def rewritten_with(self, partition: str) -> list[str]:
        """Return the partitions that `combine` must process together when this partition changes."""
        return [partition]

    def is_visible(self, partition: str) -> bool:
        """Return whether the partition is visible to readers of the table."""
        return True

    def _write(self, df: DataFrame) -> dict[str, str]:
        # Keep the partition column in the data files so folders from different batches can be read together.
        file_format = Parquet(partition_by="partition_value")
        batch_path = storage.reserve_folder(
            self._spark, storage.join_path(self._home, "rows"), "batch"
        )
        file_format.write(
            file_format.arrange(
                self._combine(df).withColumn(file_format.partition_by, named(self._key))
            ),
            batch_path,
        )
        partition_paths = list_partitions(self._spark, batch_path)
        for path in partition_paths.values():
            storage.ensure_owned_subfolder(
                self._spark, batch_path, path.rpartition("/")[2]
            )
        return partition_paths

    def _switch_to(self, manifest: Mapping[str, str]) -> None:
        self._partitions = dict(manifest)
        self._table.switch_partitions(
            {value: path for value, path in manifest.items() if self.is_visible(value)}
        )
