"""A catalog table and the operations that replace its data.

Data is always written to a new directory, and the table location is updated only after the write
completes. A failed or killed write is therefore never visible, the previous data stays readable
until the swap, and a table can be overwritten by a query that reads from it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakemover import storage
from lakemover.errors import ProtectedData, TableExists, validate_count
from lakemover.functions.sql_text import quote_identifier, quote_text, settings_sql
from lakemover.tables import formats
from lakemover.tables.formats import (
    NULL_PARTITION,
    TEXT_LAYOUT_PROPERTY,
    Parquet,
    StoredFiles,
    TableFormat,
)

WriteMode = Literal["create", "overwrite"]


@dataclass(frozen=True)
class Table:
    """A reference to a table or view in the session catalog. It may not exist yet."""

    spark: SparkSession
    database: str
    name: str

    @property
    def sql_name(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def refresh(self) -> None:
        """Refresh the cached file listing to pick up files appended by a stream."""
        self.spark.catalog.refreshTable(self.sql_name)

    def properties(self) -> dict[str, str]:
        return self._entry().get("table_properties", {})

    def typed_select_sql(self) -> str:
        """Return a query that reads an existing lake table with its original column types."""
        metadata = self._entry()
        return formats.typed_select_sql(
            self.sql_name,
            metadata.get("table_properties", {}),
            _is_hive_text_table(metadata),
        )

    def partition_column(self) -> str | None:
        return _partition_column(self._entry())

    def files(self) -> StoredFiles:
        """Return the storage descriptor of an existing table."""
        return self._files_in(self._entry())

    def folders(self) -> set[str]:
        """Return all data directories of an existing table, including partition locations."""
        metadata = self._entry()
        return (
            {metadata["location"], *(self._partitions(metadata) or {}).values()}
            if "location" in metadata
            else set()
        )

    def save(
        self,
        df: DataFrame,
        mode: WriteMode = "create",
        file_format: TableFormat = Parquet(),
        recount: bool = False,
        expected_rows: int | None = None,
    ) -> int:
        """Create or replace the table's data and schema from `df`, and return the number of rows written.

        With `recount`, the new files are read back and committed only if their row count matches the write.
        With `expected_rows`, they are committed only if exactly that many rows were written.
        """
        self.require_writable(mode)
        observation = Observation()
        # Observe in the write stage, the only stage where a retried task is not double-counted.
        observed_df = file_format.arrange(df).observe(
            observation, F.count(F.lit(1)).alias("rows")
        )
        with self.drafting() as output_dir:
            files = file_format.write(observed_df, output_dir)
            if recount:
                validate_count(
                    self.sql_name, files.count(self.spark), observation.get["rows"]
                )
            validate_count(self.sql_name, observation.get["rows"], expected_rows)
        self.adopt(files)
        return observation.get["rows"]

    def require_writable(self, mode: WriteMode) -> None:
        """Fail fast, before any data is read, if the table cannot be written in this mode."""
        if mode not in ("create", "overwrite"):
            raise ValueError(f"Unknown write mode {mode!r}")
        if self.exists():
            if mode == "create":
                raise TableExists(f"{self.database}.{self.name} already exists")
            self.require_droppable()

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a new output directory for the table, and delete it if the write fails."""
        output_dir = storage.reserve_folder(
            self.spark,
            get_database_location(self.spark, self.database),
            self.name.lstrip("_"),
        )
        try:
            yield output_dir
        except Exception:
            storage.delete_owned_folder(self.spark, output_dir)
            raise

    def adopt(self, files: StoredFiles) -> None:
        """Commit fully written files to the table, and delete the previous files if this process wrote them."""
        previous_files = self.point_at(files)
        if previous_files and previous_files.location != files.location:
            storage.delete_owned_folder(self.spark, previous_files.location)

    def point_at(self, files: StoredFiles) -> StoredFiles | None:
        """Point the table at fully written files, and return the previous files without deleting them.

        An unpartitioned table is altered in place if its schema is unchanged, or if it is Parquet and only appends
        columns. If interrupted after adding the columns, it returns the previous rows with nulls in the new columns.
        """
        metadata = self._droppable_entry() if self.exists() else {}
        previous_files = self._files_in(metadata) if "location" in metadata else None
        if (
            previous_files
            and not files.partition_by
            and (added_fields := _added_columns(previous_files, files)) is not None
        ):
            if added_fields:
                self.spark.sql(
                    f"ALTER TABLE {self.sql_name} ADD COLUMNS ({formats.column_list(added_fields)})"
                )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION {quote_text(files.location)}"
            )
            return previous_files
        self.unregister()
        try:
            self._register(files)
        except Exception:
            if previous_files and not self.exists():
                self._register(previous_files)
            raise
        return previous_files

    def switch_partitions(self, locations: Mapping[str, str]) -> None:
        """Sync the table's partitions to `locations` (partition value to path), altering only those that differ."""
        metadata = self._droppable_entry()
        partition_key = quote_identifier(_partition_column(metadata))
        current = self._partitions(metadata)

        def build_partition_spec(value: str) -> str:
            return f"PARTITION ({partition_key} = {'NULL' if value == NULL_PARTITION else quote_text(value)})"

        clauses = {
            value: f"LOCATION {quote_text(path)}"
            for value, path in locations.items()
            if current.get(value) != path
        }
        to_add = [
            f"{build_partition_spec(value)} {clause}"
            for value, clause in clauses.items()
            if value not in current
        ]
        to_drop = [
            build_partition_spec(value) for value in current if value not in locations
        ]
        changes = [
            f"{build_partition_spec(value)} SET {clause}"
            for value, clause in clauses.items()
            if value in current
        ]
        changes += [f"ADD {' '.join(to_add)}"] if to_add else []
        changes += [f"DROP {', '.join(to_drop)}"] if to_drop else []
        for change in changes:
            self.spark.sql(f"ALTER TABLE {self.sql_name} {change}")

    def define_view(
        self, query: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace a view whose schema evolves with its query."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} WITH SCHEMA EVOLUTION"
            f" {settings_sql('TBLPROPERTIES', properties or {})} AS {query}"
        )

    def require_droppable(self) -> None:
        """Raise if the existing table is catalog-managed, since dropping it would also delete its files."""
        self._droppable_entry()

    def unregister(self) -> None:
        """Remove the catalog entry, if any, without deleting data files."""
        if self.exists():
            object_type = (
                "VIEW" if self._droppable_entry()["type"] == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {self.sql_name}")

    def drop(self) -> None:
        """Drop an existing table, deleting only the files that this process wrote."""
        locations = self.folders()
        self.unregister()
        for location in locations:
            storage.delete_owned_folder(self.spark, location)

    def _entry(self) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON"
            ).collect()[0][0]
        )

    def _droppable_entry(self) -> dict:
        metadata = self._entry()
        if metadata["type"] == "MANAGED":
            raise ProtectedData(
                f"Dropping {self.database}.{self.name} would delete files that another job wrote"
            )
        return metadata

    def _files_in(self, metadata: dict) -> StoredFiles:
        properties = {
            key: value
            for key, value in metadata.get("table_properties", {}).items()
            if key == TEXT_LAYOUT_PROPERTY
        }
        if _is_hive_text_table(metadata):
            return StoredFiles(
                metadata["location"], formats.LINE_COLUMN, "text", properties=properties
            )
        return StoredFiles(
            location=metadata["location"],
            columns=formats.column_list(self.read().schema),
            provider=metadata["provider"].lower(),
            options=metadata.get("storage_properties", {}),
            properties=properties,
            partition_by=_partition_column(metadata),
            partitions=self._partitions(metadata),
        )

    def _partitions(self, metadata: dict) -> dict[str, str] | None:
        if not _partition_column(metadata):
            return None
        # Use the JVM catalog API because SQL needs one statement per partition location.
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        jvm_partitions = catalog.listPartitions(
            self.database, self.name, self.spark._jvm.scala.Option.empty()
        ).toIndexedSeq()
        partitions = map(jvm_partitions.apply, range(jvm_partitions.size()))
        return {
            partition.spec().values().head(): unquote(partition.location().toString())
            for partition in partitions
        }

    def _register(self, files: StoredFiles) -> None:
        storage_clauses = f"LOCATION {quote_text(files.location)} {settings_sql('TBLPROPERTIES', files.properties)}"
        if has_persistent_catalog(self.spark) and (
            hive_ddl := formats.build_hive_text_ddl(files.properties)
        ):
            self.spark.sql(
                f"CREATE EXTERNAL TABLE {self.sql_name} {hive_ddl} {storage_clauses}"
            )
            return
        partition_clause = (
            f"PARTITIONED BY ({quote_identifier(files.partition_by)})"
            if files.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({files.columns}) USING {files.provider}"
            f" {settings_sql('OPTIONS', files.options)} {partition_clause} {storage_clauses}"
        )
        if files.partitions is not None:
            self.switch_partitions(files.partitions)
        elif files.partition_by:
            self.spark.catalog.recoverPartitions(self.sql_name)


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether the catalog is a Hive metastore, which outlives the session and is visible to other engines."""
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the storage location of an existing database."""
    return unquote(spark.catalog.getDatabase(quote_identifier(database)).locationUri)


def _added_columns(
    old_files: StoredFiles, new_files: StoredFiles
) -> list[StructField] | None:
    """Return the columns that `new_files` appends to `old_files`, or None if the table must be recreated."""
    if (
        replace(old_files, location=new_files.location, columns=new_files.columns)
        != new_files
    ):
        return None
    if old_files.columns == new_files.columns:
        return []
    old_fields, new_fields = (
        StructType.fromDDL(files.columns).fields for files in (old_files, new_files)
    )
    return (
        new_fields[len(old_fields) :]
        if new_files.provider == "parquet"
        and new_fields[: len(old_fields)] == old_fields
        else None
    )


def _partition_column(metadata: dict) -> str | None:
    return next(iter(metadata.get("partition_columns", [])), None)


def _is_hive_text_table(metadata: dict) -> bool:
    return metadata.get("provider") == "hive" and TEXT_LAYOUT_PROPERTY in metadata.get(
        "table_properties", {}
    )
