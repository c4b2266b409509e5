"""Publish delimited text tables that other engines can query in place using only a persistent catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NullType, StringType, StructField, StructType

from lakemover.lake.quarantine import LoadCounts, load_text_table
from lakemover.operators.concurrency import run_concurrently
from lakemover.operators.frames import create_local_dataframe, union_all
from lakemover.profiling.columns import value_profile
from lakemover.sources.base import Source
from lakemover.tables import DelimitedText, Lake, Namespace, Table
from lakemover.tables.table import has_persistent_catalog

_COLUMN_METADATA_SCHEMA = "table_name string, column_no int, column_name string, lake_type string, field_delimiter string"


class _PublishedTextFormat(DelimitedText):
    """Text format that validates only string columns, since readers of published tables support NaN and infinity."""

    def unsafe_reason(self, schema: StructType) -> Column:
        string_mask = [isinstance(field.dataType, StringType) for field in schema]
        masked_fields = [
            field if is_string else StructField(field.name, NullType())
            for field, is_string in zip(schema, string_mask)
        ]
        return super().unsafe_reason(StructType(masked_fields))


def publish_text_tables(
    source: Source,
    database: str,
    delimiters: Mapping[str, str],
    lake: Lake,
    concurrency: int = 4,
) -> dict[str, LoadCounts]:
    """Import the tables in `delimiters` as Snappy-compressed text with legacy types, overwriting existing ones.

    Each is registered as an external Hive text table, with its columns, types, location, delimiter and null
    marker. Rows that the text format would corrupt go to the database's quarantine, with the reason.
    """
    if not has_persistent_catalog(lake.spark):
        raise ValueError(
            "Other engines cannot see this session's catalog; see lakemover.session.persistent_session"
        )
    target_db = lake.database(database).create()
    quarantine_db = lake.quarantine(database).create()

    def publish_table(name: str) -> LoadCounts:
        df = source.read(database, name)
        text_format = _PublishedTextFormat(delimiters[name])
        return load_text_table(
            df,
            target_db.table(name),
            quarantine_db.table(name),
            text_format,
            "legacy",
            "overwrite",
        )

    return dict(
        zip(
            delimiters,
            run_concurrently(
                lake.spark,
                [partial(publish_table, name) for name in delimiters],
                concurrency,
            ),
        )
    )


def describe_published_tables(database: Namespace) -> DataFrame:
    """Return metadata and row, null and distinct counts for each column of each table, using Hive's own reader."""
    empty_df = create_local_dataframe(
        database.spark,
        [],
        f"{_COLUMN_METADATA_SCHEMA}, row_count long, null_count long, distinct_count long",
    )
    return union_all([empty_df, *map(_describe_table, database.tables())])


def _describe_table(table: Table) -> DataFrame:
    table_metadata = json.loads(
        table.spark.sql(f"DESCRIBE TABLE EXTENDED {table.sql_name} AS JSON").first()[0]
    )
    df = table.read()
    delimiter = table_metadata["storage_properties"]["field.delim"]
    column_metadata = [
        (table.name, position, *column, delimiter)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    columns_df = create_local_dataframe(
        table.spark, column_metadata, _COLUMN_METADATA_SCHEMA
    )
    counts_df = value_profile(df).select(
        "column_name", "row_count", "null_count", "distinct_count"
    )
    return columns_df.join(counts_df, "column_name").select(
        *columns_df.columns, *counts_df.columns[1:]
    )
