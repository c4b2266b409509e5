"""Discover what to migrate from a source's catalogs. Names are matched exactly and are not normalized."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemover.operators.joins import join_lookup
from lakemover.sources.base import BASE_TABLE, Source

# Monitoring and lock-log tables to exclude when migrating all owned databases.
SYSTEM_TABLES = (
    "AlertRequest",
    "MonitorRequest",
    "Dyn_LockLog_xsd",
    "Shredded_LockTbl",
    "Shredded_TransTbl",
)


def list_databases(source: Source, owner: str) -> DataFrame:
    """Return the `database_name` of each database directly owned by `owner`."""
    return (
        source.databases()
        .filter(F.col("owner_name") == owner)
        .select("database_name")
        .distinct()
    )


def base_tables(objects_df: DataFrame) -> DataFrame:
    """Return `(database_name, table_name)` for each base table in an object catalog."""
    return (
        objects_df.filter(F.col("table_kind") == BASE_TABLE)
        .select("database_name", "table_name")
        .distinct()
    )


def list_objects(source: Source, database: str) -> DataFrame:
    """Return `(table_name, table_kind)` for each object in a database, plus `size_bytes` if available."""
    objects_df = source.tables().filter(F.col("database_name") == database)
    return objects_df.select(
        [
            name
            for name in ("table_name", "table_kind", "size_bytes")
            if name in objects_df.columns
        ]
    )


def list_base_tables(source: Source, database: str) -> DataFrame:
    """Return `(database_name, table_name)` for each base table in a database, skipping views and other objects."""
    return base_tables(source.tables().filter(F.col("database_name") == database))


def list_tables(source: Source, database: str) -> DataFrame:
    """Return `(database_name, table_name)` for all of a database's objects, looked up by its uppercase name."""
    return (
        source.tables()
        .filter(F.col("database_name") == database.upper())
        .select("database_name", "table_name")
    )


def exclude_tables(tables_df: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter out tables with the given names (case-sensitive)."""
    return tables_df.filter(~F.col("table_name").isin(list(names)))


def list_owned_tables(
    source: Source, owner: str, exclude: Collection[str] = SYSTEM_TABLES
) -> DataFrame:
    """List base tables in all databases owned by `owner`, plus one row per database with a null `table_name`."""
    owned_databases_df = list_databases(source, owner)
    tables_df = join_lookup(
        exclude_tables(base_tables(source.tables()), exclude),
        owned_databases_df,
        ["database_name"],
    )
    return tables_df.unionByName(owned_databases_df, allowMissingColumns=True)
