"""Reconcile shared columns by a key that is unique in the source but may not be in the target."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from lakemover.functions.sql_text import named
from lakemover.functions.text_fields import NULL_WORD
from lakemover.operators.joins import join_lookup

# Decimals that agree in this many leading digits differ only in precision.
_MATCHING_DIGITS = 12


def find_differences_by_key(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return keys that are `missing`, `extra`, `duplicated` or `changed` in the target, with the differing columns.

    The target is first aggregated to one row per key with each column's min and max, so a hot key is joined
    only once. All duplicates equal the source value if and only if both the min and the max do.
    """
    shared_columns = _shared_columns(source_df, target_df, key)
    target_by_key_df = (
        target_df.filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.struct([_aggregate_value_range(name) for name in shared_columns]).alias(
                "_copied"
            ),
        )
    )
    source_by_key_df = source_df.select(
        named(key),
        F.struct([named(name) for name in shared_columns]).alias("_original"),
    )

    def column_differs(name: str) -> Column:
        source_value = F.col("_original")[name]
        target_range = F.col("_copied")[name]
        is_match = target_range["least"].eqNullSafe(source_value) & target_range[
            "greatest"
        ].eqNullSafe(source_value)
        return ~is_match | (target_range["has_null"] & source_value.isNotNull())

    is_missing = F.col("_copies").isNull()
    is_extra = F.col("_original").isNull()
    changed_columns = F.concat_ws(
        ",", *[F.when(column_differs(name), name) for name in shared_columns]
    )
    status = (
        F.when(is_missing, "missing")
        .when(is_extra, "extra")
        .when(F.col("_copies") > 1, "duplicated")
        .otherwise("changed")
    )
    comparison_df = source_by_key_df.join(target_by_key_df, key, "full").select(
        named(key),
        status.alias("status"),
        F.coalesce("_copies", F.lit(0)).alias("target_rows"),
        F.when(is_missing | is_extra, "")
        .otherwise(changed_columns)
        .alias("changed_columns"),
    )
    return comparison_df.filter(
        (F.col("status") != "changed") | (F.col("changed_columns") != "")
    )


def count_column_mismatches(
    source_df: DataFrame, target_df: DataFrame, key: str, updated_at_col: str
) -> DataFrame:
    """Count values corrupted in migration by column and cause, with the smallest affected key for each.

    Only rows whose `updated_at_col` timestamps fall in the same second on both sides are compared, since
    the others were updated at the source after they were copied.
    """
    shared_columns = _shared_columns(source_df, target_df, key)

    def select_row_versions(df: DataFrame, struct_name: str) -> DataFrame:
        # Truncate to seconds as a string to avoid depending on the session time zone; null timestamps match.
        truncated_ts = F.coalesce(
            F.substring_index(named(updated_at_col).cast("string"), ".", 1), F.lit("")
        )
        return df.select(
            named(key),
            truncated_ts.alias("_second"),
            F.struct([named(name) for name in shared_columns]).alias(struct_name),
        )

    causes = [
        _classify_mismatch(
            F.col("_original")[name],
            F.col("_copy")[name],
            source_df.schema[name].dataType,
            name == updated_at_col,
        )
        for name in shared_columns
    ]
    joined_df = join_lookup(
        select_row_versions(target_df, "_copy"),
        select_row_versions(source_df, "_original"),
        [key, "_second"],
    )
    return (
        joined_df.select(
            named(key), F.posexplode(F.array(causes)).alias("_column_no", "cause")
        )
        .filter(F.col("cause").isNotNull())
        .groupBy(
            F.get(F.lit(shared_columns), "_column_no").alias("column_name"), "cause"
        )
        .agg(
            F.count(F.lit(1)).alias("cell_count"),
            F.min(named(key)).alias(f"first_{key}"),
        )
    )


def _shared_columns(source_df: DataFrame, target_df: DataFrame, key: str) -> list[str]:
    return [
        name for name in source_df.columns if name != key and name in target_df.columns
    ]


def _aggregate_value_range(name: str) -> Column:
    value = named(name)
    return F.struct(
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.bool_or(value.isNull()).alias("has_null"),
    ).alias(name)


def _classify_mismatch(
    source_value: Column,
    target_value: Column,
    data_type: DataType,
    is_join_timestamp: bool,
) -> Column:
    """Return the cause of a mismatch between two values, or null if they are equal."""
    cause = F.when(source_value.eqNullSafe(target_value), None).when(
        target_value.isNull(), "value_lost"
    )
    if isinstance(data_type, StringType):
        cause = (
            cause.when(
                source_value.isNull() & (target_value == NULL_WORD), "null_as_word"
            )
            .when(F.rtrim(source_value) == F.rtrim(target_value), "padding")
            .when(source_value.startswith(target_value), "cut_short")
            .when(
                F.regexp_replace(source_value, r"[^\x00-\x7F]", "?") == target_value,
                "encoding",
            )
        )
    elif isinstance(data_type, DecimalType):
        cause = cause.when(
            _nearly_equal(source_value, target_value, data_type), "precision"
        )
    return cause.otherwise("precision" if is_join_timestamp else "other")


def _nearly_equal(
    source_value: Column, target_value: Column, decimal_type: DecimalType
) -> Column:
    """Check whether two decimals are within the relative tolerance, using exact arithmetic.

    Any difference within the tolerance fits a narrower type that can be scaled up without losing digits.
    """
    diff_type = DecimalType(
        max(decimal_type.precision - _MATCHING_DIGITS, decimal_type.scale, 1),
        decimal_type.scale,
    )
    return F.abs(F.try_subtract(source_value, target_value)).try_cast(
        diff_type
    ) * Decimal(10**_MATCHING_DIGITS) <= F.abs(source_value)
