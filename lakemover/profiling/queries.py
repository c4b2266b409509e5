"""Predefined profiling queries for the source tables of the bank extract in `data_dir`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemover.catalog.columns import get_table_columns
from lakemover.operators.frames import union_with_label
from lakemover.profiling import columns, splits
from lakemover.sources.folder import read_parquet_table, read_parquet_tables

_SPLIT_COLUMNS = ("posting_id", "account_id")

# Each table's qualified name as it appears in the source catalog.
_CATALOG_NAMES = {
    "postings": ("Ledger", "Postings"),
    "accounts": ("Ledger", "Accounts"),
    "case_files": ("Casework", "Case_Files"),
}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for every column of postings and accounts."""
    return _profile_each_table(
        columns.value_profile,
        read_parquet_tables(spark, data_dir, "postings", "accounts"),
    )


def text_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each string column that would be corrupted in a delimited text lake."""
    return _profile_each_table(
        columns.text_hazards, read_parquet_tables(spark, data_dir, *_CATALOG_NAMES)
    )


def decimal_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the digits each decimal column uses, and count values that could lose precision as doubles."""
    return _profile_each_table(
        columns.decimal_digits,
        read_parquet_tables(spark, data_dir, "postings", "accounts"),
    )


def target_column_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each string column's length in characters and bytes with its declared size in the source."""
    catalog_df = read_parquet_table(spark, data_dir, "catalog_columns")
    length_profiles = {
        name: columns.profile_string_lengths(
            df, get_table_columns(catalog_df, *_CATALOG_NAMES[name])
        )
        for name, df in read_parquet_tables(spark, data_dir, *_CATALOG_NAMES).items()
    }
    return union_with_label("table_name", length_profiles)


def split_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of postings across 16 readers using equal-width key ranges."""
    return splits.plan_equal_width_splits(
        read_parquet_table(spark, data_dir, "postings"), _SPLIT_COLUMNS
    )


def approx_balanced_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split boundaries that distribute postings approximately evenly across 16 readers."""
    return splits.plan_balanced_splits(
        read_parquet_table(spark, data_dir, "postings"), _SPLIT_COLUMNS
    )


def approx_hot_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in three candidate split columns of postings that would overload a reader or warehouse node."""
    return splits.find_hot_keys(
        read_parquet_table(spark, data_dir, "postings"),
        ["account_id", "booked_on", "channel"],
    )


def _profile_each_table(
    profile_fn: Callable[[DataFrame], DataFrame], tables: dict[str, DataFrame]
) -> DataFrame:
    return union_with_label(
        "table_name", {name: profile_fn(df) for name, df in tables.items()}
    )
