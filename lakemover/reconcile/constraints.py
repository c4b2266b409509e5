"""Validate constraints that the source enforces but that are not carried over to the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemover.functions.aggregates import sum_or_zero
from lakemover.functions.sql_text import named
from lakemover.operators.frames import union_all

_SIZED_TYPES = ("CHAR", "VARCHAR")
_CHECK_RESULTS_TYPE = "array<struct<column_name string, rule_name string, violations long, checked_rows long>>"


def check_constraints(
    df: DataFrame, catalog_df: DataFrame, unique_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `(column_name, rule_name, violations, checked_rows)` for the `not_null`, `length` and `unique` rules.

    `catalog_df` is the source's column catalog for this table; one row per target column is collected
    from it. All declared constraints are checked in one scan, plus one aggregation per unique column.
    """
    column_def = F.min_by(
        F.struct("source_type", "type_size", "is_nullable"), "column_no"
    )
    column_defs_df = (
        catalog_df.filter(F.col("columnname").isin(df.columns))
        .groupBy("columnname")
        .agg(column_def)
    )
    check_exprs, row_count = [], F.count(F.lit(1))
    for name, (source_type, size, is_nullable) in column_defs_df.collect():
        if is_nullable is False:
            check_exprs.append(
                _build_check_result(
                    name, "not_null", F.count_if(named(name).isNull()), row_count
                )
            )
        if (
            source_type in _SIZED_TYPES
            and size is not None
            and isinstance(df.schema[name].dataType, StringType)
        ):
            check_exprs.append(
                _build_check_result(
                    name, "length", F.count_if(F.length(named(name)) > size), row_count
                )
            )

    result_dfs = [
        df.agg(F.array(check_exprs).cast(_CHECK_RESULTS_TYPE).alias("findings"))
    ]
    for name in unique_columns:
        duplicate_count = sum_or_zero(
            F.when(named(name).isNotNull() & (F.col("_copies") > 1), F.col("_copies"))
        )
        value_counts_df = df.groupBy(named(name)).agg(
            F.count(F.lit(1)).alias("_copies")
        )
        result_dfs.append(
            value_counts_df.agg(
                F.array(
                    _build_check_result(
                        name, "unique", duplicate_count, sum_or_zero("_copies")
                    )
                ).alias("findings")
            )
        )
    return union_all(result_dfs).select(F.inline("findings"))


def find_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    source_parent_df: DataFrame,
    key: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute `agg_exprs` for each foreign key in the target's `child_df` that is missing from its `parent_df`.

    `cause` distinguishes parents lost in migration (`parent_not_copied`) from `parent_not_at_source`.
    All three inputs are reduced to one row per key before joining.
    """
    child_keys_df = (
        child_df.filter(named(key).isNotNull()).groupBy(named(key)).agg(*agg_exprs)
    )
    source_keys_df = (
        source_parent_df.select(named(key))
        .distinct()
        .withColumn("cause", F.lit("parent_not_copied"))
    )
    return (
        child_keys_df.join(parent_df.select(named(key)).distinct(), key, "left_anti")
        .join(source_keys_df, key, "left")
        .fillna({"cause": "parent_not_at_source"})
    )


def _build_check_result(
    column: str, rule: str, violations: Column, checked_rows: Column
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule_name"),
        violations.alias("violations"),
        checked_rows.alias("checked_rows"),
    )
