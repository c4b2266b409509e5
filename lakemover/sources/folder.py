"""Folder-based sources with one `<name>.parquet` file or subfolder per table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.operators.frames import create_local_dataframe
from lakemover.sources.base import BASE_TABLE, Source

_SUFFIX = ".parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a folder."""
    return spark.read.parquet(storage.join_path(folder, name + _SUFFIX))


def read_parquet_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read Parquet tables from a folder into a dict keyed by table name."""
    return {name: read_parquet_table(spark, folder, name) for name in names}


@dataclass(frozen=True)
class FolderSource(Source):
    """A single database with no owner. Exposes the tables in `names`, or all tables in the folder by default."""

    spark: SparkSession
    folder: str
    database: str
    names: Collection[str] | None = None

    def databases(self) -> DataFrame:
        return create_local_dataframe(
            self.spark,
            [(self.database, None)],
            "database_name string, owner_name string",
        )

    def tables(self) -> DataFrame:
        names = self.names
        if names is None:
            files = storage.list_names(self.spark, self.folder)
            names = [
                name.removesuffix(_SUFFIX) for name in files if name.endswith(_SUFFIX)
            ]
        sizes = {
            name: storage.get_size_bytes(
                self.spark, storage.join_path(self.folder, name + _SUFFIX)
            )
            for name in names
        }
        entries = [
            (self.database, name, BASE_TABLE, size) for name, size in sizes.items()
        ]
        schema = "database_name string, table_name string, table_kind string, size_bytes long"
        return create_local_dataframe(self.spark, entries, schema)

    def read(self, database: str, table: str) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, table)


@dataclass(frozen=True)
class Extract(Source):
    """An offline warehouse extract containing catalog dumps and tables stored under lowercase names.

    Names in the `catalog_databases` and `catalog_tables` dumps are space-padded and are trimmed on read.
    `readable` is an allowlist of tables the migration may read; by default all tables are allowed.
    """

    spark: SparkSession
    folder: str
    readable: Collection[str] | None = None

    def databases(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "catalog_databases").select(
            F.rtrim("databasename").alias("database_name"),
            F.rtrim("ownername").alias("owner_name"),
        )

    def tables(self) -> DataFrame:
        """Return the object catalog, including `size_bytes` and `depends_on`."""
        return read_parquet_table(self.spark, self.folder, "catalog_tables").select(
            F.rtrim("databasename").alias("database_name"),
            F.rtrim("tablename").alias("table_name"),
            F.col("tablekind").alias("table_kind"),
            "size_bytes",
            "depends_on",
        )

    def read(self, database: str, table: str) -> DataFrame:
        if self.readable is not None and table.lower() not in self.readable:
            raise PermissionError(f"The migration may not read {database}.{table}")
        return read_parquet_table(self.spark, self.folder, table.lower())


class ApplianceExtract(Extract):
    """An extract with a single catalog, `appliance_tables`, that has no owners, object types or name padding."""

    def databases(self) -> DataFrame:
        return self.tables().select(
            "database_name", F.lit(None).cast("string").alias("owner_name")
        )

    def tables(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "appliance_tables").select(
            F.col("databasename").alias("database_name"),
            F.col("tablename").alias("table_name"),
            F.lit(BASE_TABLE).alias("table_kind"),
        )
