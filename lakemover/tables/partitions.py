"""Selectively overwrite a table's rows, rewriting only the affected partitions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from lakemover import storage
from lakemover.functions.predicates import is_in
from lakemover.functions.sql_text import named
from lakemover.tables.formats import NULL_PARTITION, Parquet
from lakemover.tables.table import Table


def replace_rows(table: Table, condition: Column, new_df: DataFrame) -> None:
    """Replace the rows of a Parquet table that match `condition` with `new_df`, which is read and written once.

    An unpartitioned table is rewritten and swapped as a whole. In a partitioned table, each affected
    partition is swapped independently, so an interrupted call is safe to retry.
    """
    current_df = table.read()
    partition_col = table.partition_column()
    retained_df = current_df.filter(~condition.eqNullSafe(True))
    if partition_col is None:
        table.save(retained_df.unionByName(new_df), "overwrite")
        return

    file_format = Parquet(partition_col)
    stale_partitions_df = (
        current_df.filter(condition)
        .select(named(partition_col).cast("string"))
        .distinct()
    )
    affected = {
        NULL_PARTITION if value is None else value
        for (value,) in stale_partitions_df.collect()
    }
    with table.drafting() as staging_path:
        # Union with an empty DataFrame to align the new rows with the table's column order and types.
        file_format.write(
            file_format.arrange(current_df.limit(0).unionByName(new_df)), staging_path
        )
        affected |= list_partitions(table.spark, staging_path).keys()
        partition_filter = is_in(
            current_df.schema[partition_col],
            [None if value == NULL_PARTITION else value for value in affected],
        )
        file_format.append(
            file_format.arrange(retained_df.filter(partition_filter)), staging_path
        )
    unchanged = {
        value: path
        for value, path in table.files().partitions.items()
        if value not in affected
    }
    table.switch_partitions(unchanged | list_partitions(table.spark, staging_path))


def list_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value, as a string, to the path of its `key=value` subfolder."""
    names = [name for name in storage.list_names(spark, path) if "=" in name]
    return {
        unquote(name.partition("=")[2]): storage.join_path(path, name) for name in names
    }
