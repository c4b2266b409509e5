"""Predefined queries that reconcile a bank's managed tables with their source tables, both in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.catalog.columns import get_table_columns
from lakemover.lake.loading import with_month
from lakemover.operators.frames import union_with_label
from lakemover.reconcile import bags, constraints, counts, keyed
from lakemover.sources.folder import read_parquet_table, read_parquet_tables


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table row counts between the source and the managed schema."""
    source_tables = read_parquet_tables(
        spark, data_dir, "accounts", "postings", "case_files", "nation"
    )
    managed_tables = {
        "accounts": read_parquet_table(spark, data_dir, "managed_accounts"),
        "postings": read_parquet_table(spark, data_dir, "managed_postings"),
        "nation": source_tables["nation"],
        "region": read_parquet_table(spark, data_dir, "region"),
    }
    return counts.compare_counts(
        counts.count_table_rows(spark, source_tables),
        counts.count_table_rows(spark, managed_tables),
    )


def reconcile_row_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose occurrence count differs between source and target."""
    return bags.find_row_differences(
        *_read_source_and_target(spark, data_dir, "postings"), day="booked_on"
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target posting counts and exact amount totals by month and currency."""
    postings_dfs = [
        with_month(df, "booked_on", "booked_month")
        for df in _read_source_and_target(spark, data_dir, "postings")
    ]
    return bags.compare_control_totals(
        *postings_dfs, ["booked_month", "currency"], "amount"
    )


def reconcile_daily_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target posting fingerprints for each booking day."""
    return bags.compare_by_fingerprint(
        *_read_source_and_target(spark, data_dir, "postings"), ["booked_on"]
    )


def approx_distinct_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target null counts and approximate distinct counts for each postings column."""
    return bags.compare_sketches(*_read_source_and_target(spark, data_dir, "postings"))


def sampled_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target rows for a deterministic 5% sample of posting IDs."""
    return bags.compare_sample(
        *_read_source_and_target(spark, data_dir, "postings"), "posting_id"
    )


def reconcile_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are missing, extra, duplicated or changed in the target."""
    return keyed.find_differences_by_key(
        *_read_source_and_target(spark, data_dir, "accounts"), "account_id"
    )


def reconcile_column_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value mismatches by column and cause for accounts that have not changed at the source."""
    return keyed.count_column_mismatches(
        *_read_source_and_target(spark, data_dir, "accounts"),
        "account_id",
        "updated_at",
    )


def managed_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source's constraints in the managed accounts and postings."""
    catalog_df = read_parquet_table(spark, data_dir, "catalog_columns")
    accounts_df, postings_df = read_parquet_tables(
        spark, data_dir, "managed_accounts", "managed_postings"
    ).values()
    results_by_table = {
        "accounts": constraints.check_constraints(
            accounts_df,
            get_table_columns(catalog_df, "Ledger", "Accounts"),
            ["account_id"],
        ),
        "postings": constraints.check_constraints(
            postings_df, get_table_columns(catalog_df, "Ledger", "Postings")
        ),
    }
    return union_with_label("table_name", results_by_table)


def managed_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are referenced by managed postings but missing from the warehouse."""
    return constraints.find_orphans(
        *read_parquet_tables(
            spark, data_dir, "managed_postings", "managed_accounts", "accounts"
        ).values(),
        "account_id",
        F.count(F.lit(1)).alias("posting_rows"),
        F.min("booked_on").alias("first_booked_on"),
        F.max("booked_on").alias("last_booked_on"),
    )


def _read_source_and_target(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_parquet_table(spark, data_dir, table), read_parquet_table(
        spark, data_dir, f"managed_{table}"
    )
