"""Built-in planning reports over the catalogs of the extract in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemover.catalog import columns, dependencies, planning
from lakemover.sources.discovery import base_tables
from lakemover.sources.folder import ApplianceExtract, Extract, read_parquet_table


def migration_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source object would be migrated, or why it would be skipped."""
    source = Extract(spark, data_dir)
    return planning.plan_migration(source.tables(), source.databases())


def lake_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the tables of both sources to lake names and flag collisions."""
    main = Extract(spark, data_dir)
    appliance = ApplianceExtract(spark, data_dir)
    return planning.map_lake_names(
        {"main": base_tables(main.tables()), "appliance": appliance.tables()}
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source tables are in the external schemas and which lake tables are no longer in the source."""
    external_df = read_parquet_table(spark, data_dir, "external_tables")
    return planning.check_lake_coverage(Extract(spark, data_dir).tables(), external_df)


def load_lane_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute all base tables across 16 load lanes of roughly equal size."""
    return planning.plan_lanes(Extract(spark, data_dir).tables())


def lake_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake column definitions for every source table."""
    return columns.build_table_definitions(
        read_parquet_table(spark, data_dir, "catalog_columns")
    )


def legacy_import_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source table's compatibility with the legacy import types."""
    return columns.check_legacy_compatibility(
        read_parquet_table(spark, data_dir, "catalog_columns")
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns that have changed since their lake table was created."""
    external_df = read_parquet_table(spark, data_dir, "external_tables")
    return columns.detect_schema_drift(
        read_parquet_table(spark, data_dir, "catalog_columns"), external_df
    )


def owned_databases_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each owner's databases recursively; a migration by direct ownership covers only depth 1."""
    return dependencies.resolve_ownership_hierarchy(
        Extract(spark, data_dir).databases()
    )


def skipped_view_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each view skipped by the migration could be rebuilt from lake tables."""
    external_df = read_parquet_table(spark, data_dir, "external_tables")
    return dependencies.check_view_readiness(
        Extract(spark, data_dir).tables(), external_df
    )


def dependency_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table and view a load wave in dependency order."""
    return dependencies.assign_load_waves(Extract(spark, data_dir).tables())


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tables and views that must cut over to the new warehouse together."""
    return dependencies.find_cutover_groups(Extract(spark, data_dir).tables())
