"""Predefined catalog queries for a bank's extract in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemover.sources import discovery
from lakemover.sources.folder import ApplianceExtract, Extract


def list_owned_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases directly owned by the MIGRATOR login."""
    return discovery.list_databases(Extract(spark, data_dir), "MIGRATOR")


def list_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base tables in the `Ledger` database."""
    return discovery.list_base_tables(Extract(spark, data_dir), "Ledger")


def list_tables_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the appliance's catalog entries for `banking` (stored in uppercase), keeping duplicates."""
    return discovery.list_tables(ApplianceExtract(spark, data_dir), "banking")


def exclude_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base tables in all databases, excluding system tables."""
    return discovery.exclude_tables(
        discovery.base_tables(Extract(spark, data_dir).tables()),
        discovery.SYSTEM_TABLES,
    )
