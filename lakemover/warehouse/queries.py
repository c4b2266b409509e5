"""Predefined warehouse loads for the bank extract in `data_dir`. Each runs in its own scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemover.lake.loading import reset_databases
from lakemover.operators.frames import create_local_dataframe
from lakemover.reconcile.counts import row_counts
from lakemover.sources.folder import read_parquet_table, read_parquet_tables
from lakemover.tables.rehearsal import create_scratch_lake
from lakemover.warehouse import external, large_values, managed
from lakemover.warehouse.releases import publish_release

_RELEASE_COLUMNS = "release_no int, table_name string, staged_rows long, verdict string, published boolean, visible_rows long"


def attach_external_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `accounts` into the lake and read it in place through the external schema."""
    lake = create_scratch_lake(spark)
    lake.database("ledger").create().table("accounts").save(
        read_parquet_table(spark, data_dir, "accounts")
    )
    external.attach_external_schema(lake, "ledger")
    return external.scan_external(lake, "ledger", "accounts")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `case_files`, reset its lake database, and read the managed copy."""
    lake = create_scratch_lake(spark)
    lake.database("casework").create().table("case_files").save(
        read_parquet_table(spark, data_dir, "case_files")
    )
    external.attach_external_schema(lake, "casework")
    managed.create_managed_schema(lake, "casework")
    managed.materialize_table(lake, "casework", "case_files")
    reset_databases(lake, ["casework"])
    return lake.managed("casework").table("case_files").read()


def load_large_values_apart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `case_files` with an overflow table, and report the location, size and hash of each body and scan."""
    lake = create_scratch_lake(spark)
    columns = ["body", "scan_image"]
    managed_table = lake.managed("casework").create().table("case_files")
    overflow_table = lake.database("casework").create().table("case_files_large_values")
    large_values.load_with_overflow(
        read_parquet_table(spark, data_dir, "case_files"),
        "file_id",
        columns,
        managed_table,
        overflow_table,
    )
    return large_values.describe_stored_values(
        "file_id", columns, managed_table, overflow_table
    )


def publish_verified_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a release of three up-to-date tables, then one with stale managed copies, and report both results."""
    lake = create_scratch_lake(spark)
    sources = read_parquet_tables(spark, data_dir, "accounts", "postings", "nation")
    stale_copies = {
        name: read_parquet_table(spark, data_dir, f"managed_{name}")
        for name in ("accounts", "postings")
    }
    report = []
    for release_no, candidates in enumerate([sources, sources | stale_copies], start=1):
        release = publish_release(
            lake, "ledger", f"release_{release_no}", candidates, sources
        )
        published_counts = dict(row_counts(lake.managed("ledger")).collect())
        for name, check in release.checks.items():
            report.append(
                (
                    release_no,
                    name,
                    check.staged_rows,
                    check.verdict,
                    release.published,
                    published_counts.get(name),
                )
            )
    return create_local_dataframe(spark, report, _RELEASE_COLUMNS)
