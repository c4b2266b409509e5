"""Column profiles with one row per column. Each derives its columns from the schema and scans the table once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructField,
    TimestampType,
)

from lakemover.functions import text_fields
from lakemover.functions.aggregates import sum_or_zero
from lakemover.functions.json_values import to_json_if_nested
from lakemover.functions.sql_text import named, quote_identifier
from lakemover.functions.type_profiles import DOUBLE_DIGITS
from lakemover.operators.frames import (
    create_local_dataframe,
    aggregate_metric_sets,
    union_with_label,
)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(table_name, column_count, row_count, null_cells)` for each table."""

    def profile_table(rows: DataFrame) -> DataFrame:
        null_counts_sql = (
            ", ".join(
                f"count(1) - count({quote_identifier(name)})" for name in rows.columns
            )
            or "0L"
        )
        return rows.selectExpr(
            f"{len(rows.columns)} AS column_count",
            "count(1) AS row_count",
            f"aggregate(array({null_counts_sql}), 0L, (total, cells) -> total + cells) AS null_cells",
        )

    if not tables:
        return create_local_dataframe(
            spark,
            [],
            "table_name string, column_count int, row_count long, null_cells long",
        )
    return union_with_label(
        "table_name", {name: profile_table(rows) for name, rows in tables.items()}
    )


def value_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency, and whether it is a candidate key."""
    string_values = F.array([_to_canonical_string(field) for field in rows.schema])
    counts_df = (
        rows.select(F.posexplode(string_values).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    zero_counts_df = create_local_dataframe(
        rows.sparkSession,
        [(i, None, 0) for i in range(len(rows.columns))],
        "column_no int, value string, count long",
    )
    is_null = F.col("value").isNull()
    counts_by_column = counts_df.unionByName(zero_counts_df).groupBy("column_no")
    return counts_by_column.agg(
        F.get(F.lit(rows.columns), "column_no").alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
        (F.count("value") == F.sum("count")).alias("is_key"),
    ).drop("column_no")


def text_hazards(rows: DataFrame) -> DataFrame:
    """Count the values in each string column that would be corrupted if written as unescaped delimited text.

    `extra_lines` is the number of extra rows that embedded line breaks would add to a raw text export.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        column = named(field.name)
        has_line_break = text_fields.has_line_break(column)
        return {
            "null_values": F.count_if(column.isNull()),
            "comma_values": F.count_if(column.contains(",")),
            "control_a_values": F.count_if(column.contains(text_fields.CONTROL_A)),
            "line_break_values": F.count_if(has_line_break),
            "null_lookalikes": F.count_if(
                column.isin(text_fields.NULL_WORD, text_fields.NULL_MARKER)
            ),
            "extra_lines": sum_or_zero(
                F.when(has_line_break, F.regexp_count(column, F.lit("\r\n|\r|\n")))
            ),
        }

    return _compute_column_metrics(rows, StringType(), build_metrics)


def decimal_digits(rows: DataFrame) -> DataFrame:
    """Profile the digits each decimal column actually uses, and count values that could lose precision as doubles."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        digits = named(field.name)
        digit_count = F.length(digits)
        significant_digits = F.length(F.rtrim(digits, F.lit("0")))
        fraction_digits = F.when(
            digit_count > 0, field.dataType.scale - (digit_count - significant_digits)
        )
        return {
            "value_count": F.count(digits),
            "max_integer_digits": F.greatest(
                F.max(digit_count - field.dataType.scale), F.lit(0)
            ),
            "max_fraction_digits": F.greatest(F.max(fraction_digits), F.lit(0)),
            "at_risk_count": F.count_if(significant_digits > DOUBLE_DIGITS),
        }

    return _compute_column_metrics(
        rows, DecimalType(), build_metrics, prepare=_unscaled_digits
    )


def profile_string_lengths(rows: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Profile each string column's length in characters and bytes, and count values exceeding its declared size.

    `catalog_df` lists `(columnname, type_size)` for this table. Overflowing values fit in the source, which
    sizes columns in characters, but would be rejected by a warehouse that sizes them in bytes.
    """
    matched_df = catalog_df.filter(F.col("columnname").isin(rows.columns))
    declared_sizes = dict(
        matched_df.groupBy("columnname").agg(F.max("type_size")).collect()
    )

    def build_metrics(field: StructField) -> dict[str, Column]:
        byte_length = F.octet_length(named(field.name))
        limit = F.lit(declared_sizes.get(field.name)).cast("int")
        return {
            "declared_size": limit,
            "max_chars": F.coalesce(F.max(F.length(named(field.name))), F.lit(0)),
            "max_bytes": F.coalesce(F.max(byte_length), F.lit(0)),
            "total_bytes": sum_or_zero(byte_length),
            "overflow_count": F.when(
                limit.isNotNull(), F.count_if(byte_length > limit)
            ),
        }

    return _compute_column_metrics(rows, StringType(), build_metrics)


def _compute_column_metrics(
    rows: DataFrame,
    dtype: DataType,
    metrics_fn: Callable[[StructField], Mapping[str, Column]],
    prepare: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Apply `prepare` to each column of the same type class as `dtype` and return one row of metrics per column."""
    fields = [field for field in rows.schema if isinstance(field.dataType, type(dtype))]
    if not fields:
        return _compute_column_metrics(
            rows.select(F.lit(None).cast(dtype).alias("none")),
            dtype,
            metrics_fn,
            prepare,
        ).limit(0)
    prepared_df = rows.select(
        [prepare(named(field.name)).alias(field.name) for field in fields]
    )
    return aggregate_metric_sets(
        prepared_df, "column_name", {field.name: metrics_fn(field) for field in fields}
    )


def _unscaled_digits(value: Column) -> Column:
    """Return a decimal's digits without leading zeros, handling both plain and scientific notation."""
    return F.ltrim(
        F.translate(F.substring_index(value.cast("string"), "E", 1), "-.", ""),
        F.lit("0"),
    )


def _to_canonical_string(field: StructField) -> Column:
    """Convert values to strings that are equal exactly when the values are, so all columns can share one aggregation."""
    value = to_json_if_nested(field)
    if isinstance(field.dataType, text_fields.FLOATING_TYPES):
        return F.when(value == 0, "0").otherwise(value.cast("string"))
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")
