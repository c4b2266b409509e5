"""Derive and check lake table schemas using a source's column catalog.

`columns_df` has one row per column: databasename, tablename, column_no, columnname, source_type,
type_size, type_scale and is_nullable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.names import external_schema_expr
from lakemover.functions.sql_text import quote_text
from lakemover.functions.type_profiles import DOUBLE_DIGITS, MAX_DECIMAL_DIGITS
from lakemover.operators.joins import join_lookup

# Lossless mapping from source types to lake types. DECIMAL is mapped separately, by precision and scale.
NATIVE_TYPES = {
    "SMALLINT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "REAL": "float",
    "DOUBLE": "double",
    "CHAR": "string",
    "VARCHAR": "string",
    "CLOB": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}

# Type mapping used by legacy text lakes. A legacy import fails on any unlisted source type.
LEGACY_TYPES = {
    "SMALLINT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "REAL": "double",
    "DOUBLE": "double",
    "DECIMAL": "double",
    "CHAR": "string",
    "VARCHAR": "string",
    "CLOB": "string",
    "BOOLEAN": "boolean",
    "DATE": "string",
    "TIME": "string",
    "TIMESTAMP": "string",
}

TEMPORAL_TYPES = ("DATE", "TIME", "TIMESTAMP")

_TABLE_KEYS = ["databasename", "tablename"]


def get_table_columns(columns_df: DataFrame, database: str, table: str) -> DataFrame:
    """Filter the column catalog to a single table."""
    return columns_df.filter(
        (F.col("databasename") == database) & (F.col("tablename") == table)
    )


def build_table_definitions(columns_df: DataFrame) -> DataFrame:
    """Build each table's column DDL with native types and count the columns needing a source-side cast to text."""
    quoted_name = F.concat(
        F.lit("`"), F.replace("columnname", F.lit("`"), F.lit("``")), F.lit("`")
    )
    definition = F.concat_ws(" ", quoted_name, F.coalesce("lake_type", F.lit("string")))
    sorted_definitions = F.sort_array(
        F.collect_list(F.struct("column_no", definition.alias("definition")))
    )
    return (
        columns_df.withColumn("lake_type", _native_type())
        .groupBy(_TABLE_KEYS)
        .agg(
            F.array_join(sorted_definitions["definition"], ", ").alias("column_list"),
            F.count(F.lit(1)).alias("column_count"),
            F.count_if(F.col("lake_type").isNull()).alias("text_casts"),
        )
    )


def check_legacy_compatibility(columns_df: DataFrame) -> DataFrame:
    """Check whether importing each table with legacy types would fail, lose precision or store dates as text."""
    is_unsupported = _mapped_type(LEGACY_TYPES).isNull()
    is_lossy = (F.col("source_type") == "DECIMAL") & ~(
        F.col("type_size") <= DOUBLE_DIGITS
    ).eqNullSafe(True)
    counts_df = columns_df.groupBy(_TABLE_KEYS).agg(
        F.count_if(is_unsupported).alias("blocked_columns"),
        F.min_by("columnname", F.when(is_unsupported, F.col("column_no"))).alias(
            "first_blocked"
        ),
        F.count_if(is_lossy).alias("lossy_columns"),
        F.count_if(F.col("source_type").isin(*TEMPORAL_TYPES)).alias(
            "temporal_columns"
        ),
    )
    verdict = (
        F.when(F.col("blocked_columns") > 0, "fails")
        .when(F.col("lossy_columns") > 0, "loses_digits")
        .when(F.col("temporal_columns") > 0, "dates_as_text")
        .otherwise("safe")
    )
    return counts_df.withColumn("verdict", verdict)


def detect_schema_drift(columns_df: DataFrame, external_df: DataFrame) -> DataFrame:
    """Find source columns `added`, `dropped`, `retyped` or `moved` since each text lake table was created."""
    lake_tables_df = external_df.select(
        "schemaname", F.col("tablename").alias("lake_table"), "lake_columns"
    )
    matched_tables_df = (
        columns_df.select(_TABLE_KEYS)
        .distinct()
        .withColumns(
            {
                "schemaname": external_schema_expr("databasename"),
                "lake_table": F.lower("tablename"),
            }
        )
        .join(lake_tables_df, ["schemaname", "lake_table"])
    )
    source_columns_df = join_lookup(
        columns_df, matched_tables_df.select(_TABLE_KEYS), _TABLE_KEYS
    ).select(
        *_TABLE_KEYS,
        F.lower("columnname").alias("column_name"),
        _position_type_struct(
            F.col("column_no"),
            F.coalesce(_mapped_type(LEGACY_TYPES), F.lit("unsupported")),
        ).alias("source"),
    )
    lake_columns_df = matched_tables_df.select(
        *_TABLE_KEYS, F.posexplode("lake_columns").alias("index", "entry")
    ).select(
        *_TABLE_KEYS,
        F.lower("entry.column_name").alias("column_name"),
        _position_type_struct(F.col("index") + 1, F.col("entry.lake_type")).alias(
            "lake"
        ),
    )
    comparison_df = (
        source_columns_df.unionByName(lake_columns_df, allowMissingColumns=True)
        .filter(F.col("column_name").isNotNull())
        .groupBy(*_TABLE_KEYS, "column_name")
        .agg(F.min("source").alias("source"), F.min("lake").alias("lake"))
    )
    drift = (
        F.when(F.col("lake").isNull(), "added")
        .when(F.col("source").isNull(), "dropped")
        .when(~F.col("lake.type").eqNullSafe(F.col("source.type")), "retyped")
        .when(F.col("lake.position") != F.col("source.position"), "moved")
    )
    return comparison_df.filter(drift.isNotNull()).select(
        *_TABLE_KEYS,
        "column_name",
        drift.alias("drift"),
        F.col("source.position").alias("source_position"),
        F.col("lake.position").alias("lake_position"),
        F.col("source.type").alias("expected_type"),
        F.col("lake.type").alias("lake_type"),
    )


def _position_type_struct(position: Column, lake_type: Column) -> Column:
    return F.struct(position.alias("position"), lake_type.alias("type"))


def _mapped_type(type_mapping: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {quote_text(source)} THEN {quote_text(lake)}"
        for source, lake in type_mapping.items()
    )
    return F.expr(f"CASE source_type {cases} END")


def _native_type() -> Column:
    """Return a column's native lake type, or null if no Spark type can represent it."""
    precision = F.col("type_size")
    scale = F.coalesce("type_scale", F.lit(0))
    is_in_range = precision.between(1, MAX_DECIMAL_DIGITS) & scale.between(0, precision)
    decimal_type = F.format_string("decimal(%d,%d)", precision, scale)
    return F.when(
        (F.col("source_type") == "DECIMAL") & is_in_range, decimal_type
    ).otherwise(_mapped_type(NATIVE_TYPES))
