"""Lake database resets and table loads partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.aggregates import exact_decimal_sum
from lakemover.functions.sql_text import named
from lakemover.tables import Lake, Parquet, Table
from lakemover.tables.layout import drop_namespaces
from lakemover.tables.table import WriteMode


def reset_databases(lake: Lake, databases: Sequence[str]) -> None:
    """Start a full refresh: drop the lake databases and their quarantines, then recreate the databases empty.

    Nothing is dropped unless all of them are under the lake root. Managed schemas are not affected.
    """
    drop_namespaces({*map(lake.quarantine, databases), *map(lake.database, databases)})
    for database in databases:
        lake.database(database).create()


def month_of(day: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day, "month")


def with_month(df: DataFrame, day: str, month_column: str) -> DataFrame:
    """Add `month_column`, containing the `day` column truncated to the month."""
    return df.withColumn(month_column, month_of(named(day)))


def load_by_month(
    df: DataFrame, table: Table, day: str, month_column: str, mode: WriteMode = "create"
) -> int:
    """Write a Parquet table partitioned by the month of `day`. Null dates go to a separate partition."""
    return table.save(
        with_month(df, day, month_column), mode, Parquet(partition_by=month_column)
    )


def summarise_partitions(
    table: Table, amount_column: str, timestamp_column: str
) -> DataFrame:
    """Return the row count, exact total amount, latest timestamp and file count of each stored partition."""
    df = table.read().withColumn("_file", F.col("_metadata.file_path"))
    return df.groupBy(named(table.partition_column())).agg(
        F.count(F.lit(1)).alias("row_count"),
        exact_decimal_sum(
            named(amount_column), df.schema[amount_column].dataType
        ).alias(f"{amount_column}_total"),
        F.max(named(timestamp_column)).alias(f"last_{timestamp_column}"),
        F.count_distinct("_file").alias("file_count"),
    )
