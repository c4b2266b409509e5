"""Compute table row counts and compare them between the source and the managed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover.functions.names import lake_name
from lakemover.operators.frames import create_local_dataframe, union_with_label
from lakemover.sources.base import Source
from lakemover.sources.discovery import list_base_tables
from lakemover.tables import Namespace


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(table_name, row_count)` for each table, with 0 for empty tables. Reads no Parquet columns."""
    return _sum_counts_by_table(
        spark,
        {name: df.select(F.lit(1).alias("row_count")) for name, df in tables.items()},
    )


def row_counts(namespace: Namespace) -> DataFrame:
    """Return `(table_name, row_count)` for every table in a lake database, external schema or managed schema."""
    return count_table_rows(
        namespace.spark, {table.name: table.read() for table in namespace.tables()}
    )


def count_source_rows(source: Source, database: str) -> DataFrame:
    """Return `(table_name, row_count)` for a database's base tables, counted by the source and keyed by lake name."""
    tables_df = list_base_tables(source, database)
    counts_by_table = {
        row.table_name: source.tally(database, row.table_name)
        for row in tables_df.collect()
    }
    lake_names = {name: lake_name(name) for name in counts_by_table}
    return _sum_counts_by_table(tables_df.sparkSession, counts_by_table).replace(
        lake_names, subset="table_name"
    )


def compare_counts(source_counts: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Return `(table_name, source_rows, target_rows, status)`, where status is match, mismatch, missing or extra."""
    source_df = source_counts.withColumnRenamed("row_count", "source_rows")
    target_df = target_counts.withColumnRenamed("row_count", "target_rows")
    status = (
        F.when(F.col("target_rows").isNull(), "missing")
        .when(F.col("source_rows").isNull(), "extra")
        .when(F.col("source_rows") == F.col("target_rows"), "match")
        .otherwise("mismatch")
    )
    return source_df.join(target_df, "table_name", "full").withColumn("status", status)


def _sum_counts_by_table(
    spark: SparkSession, counts_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Sum the counts for all tables in one aggregation, so a schema of any size takes two stages."""
    zero_counts_df = create_local_dataframe(
        spark,
        [(name, 0) for name in counts_by_table],
        "table_name string, row_count long",
    )
    counts_df = (
        zero_counts_df.unionByName(union_with_label("table_name", counts_by_table))
        if counts_by_table
        else zero_counts_df
    )
    return counts_df.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
