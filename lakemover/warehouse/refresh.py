"""Incremental refresh strategies for managed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.aggregates import exact_decimal_sum
from lakemover.functions.predicates import is_in
from lakemover.functions.sql_text import named, quote_text
from lakemover.lake.quarantine import REASON_COLUMN
from lakemover.operators.fingerprints import compute_group_fingerprints
from lakemover.operators.frames import create_local_dataframe, stage
from lakemover.reconcile.bags import compare_fingerprints, find_mismatched_days
from lakemover.tables import Parquet, Table
from lakemover.tables.formats import NULL_PARTITION
from lakemover.tables.partitions import replace_rows

# Table property that stores the watermark while a catch-up is in progress.
_PENDING_WATERMARK_PROPERTY = "lakemover.catch_up.mark"

# Maps a timestamp to its partition value. Must be monotonically non-decreasing.
PartitionTransform = Callable[[Column], Column]


class RepairFailedError(Exception):
    """A repaired table still differs from its source."""


def catch_up(
    target: Table,
    source: DataFrame,
    timestamp_column: str,
    lookback: timedelta = timedelta(days=7),
    partition_of: PartitionTransform | None = None,
) -> str | None:
    """Incrementally reload a table that has no primary key, and return the watermark used.

    The watermark is the target's maximum `timestamp_column` minus `lookback`, the allowed delay for late rows.
    It is persisted until the reload completes, so a retry reloads the same range. If the table is partitioned
    by `partition_of(timestamp_column)`, such as `lake.loading.month_of`, earlier partitions are pruned.
    """
    spark = target.spark
    watermark = target.properties().get(_PENDING_WATERMARK_PROPERTY)
    if watermark is None:
        watermark_expr = (F.max(named(timestamp_column)) - F.lit(lookback)).cast(
            "string"
        )
        watermark = (
            _read_last_partition(target).agg(watermark_expr).first()[0]
            if partition_of
            else None
        )
        watermark = watermark or target.read().agg(watermark_expr).first()[0] or ""
        spark.sql(
            f"ALTER TABLE {target.sql_name} SET TBLPROPERTIES ('{_PENDING_WATERMARK_PROPERTY}' = {quote_text(watermark)})"
        )
    reload_from_watermark(
        target, source, timestamp_column, watermark or None, partition_of
    )
    spark.sql(
        f"ALTER TABLE {target.sql_name} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING_WATERMARK_PROPERTY}')"
    )
    return watermark or None


def reload_from_watermark(
    target: Table,
    source: DataFrame,
    timestamp_column: str,
    watermark: str | None,
    partition_of: PartitionTransform | None = None,
) -> None:
    """Replace rows at or after the watermark with those from the source. With no watermark, load all source rows."""
    timestamp = named(timestamp_column)
    if watermark is None:
        replace_rows(target, timestamp.isNotNull(), source)
        return
    lower_bound = F.lit(watermark).cast(source.schema[timestamp_column].dataType)
    partition_filter = (
        named(_partition_key(target)) >= partition_of(lower_bound)
        if partition_of
        else F.lit(True)
    )
    replace_rows(
        target,
        (timestamp >= lower_bound) & partition_filter,
        source.filter(timestamp >= lower_bound),
    )


def _partition_key(table: Table) -> str:
    if (key := table.partition_column()) is None:
        raise ValueError(f"{table.sql_name} has no partitions")
    return key


def _read_last_partition(table: Table) -> DataFrame:
    """Read the partition with the highest value, found from catalog metadata without scanning files."""
    df = table.read()
    partition_field = df.schema[_partition_key(table)]
    values = [(value,) for value in table.files().partitions if value != NULL_PARTITION]
    max_value = F.max(F.col("value").cast(partition_field.dataType)).cast("string")
    return df.filter(
        is_in(
            partition_field,
            [
                *create_local_dataframe(table.spark, values, "value string")
                .agg(max_value)
                .first()
            ],
        )
    )


def repair_days(
    target: Table, source: DataFrame, day: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Reload only the days on which the target differs from the source, then verify the whole table.

    Days are compared by fingerprint, and only the list of mismatched days is collected to the driver. Returns
    `(day, action, rows_before, rows_after)`, where action is untouched, added, dropped or replaced,
    plus `<name>_after`, the exact sum after the repair, for each decimal column in `sum_columns`.
    """
    source_fingerprints = stage(compute_group_fingerprints(source, [day]))
    before_df = compute_group_fingerprints(target.read(), [day], source.columns)
    comparison_df = stage(
        compare_fingerprints(source_fingerprints.rows, before_df, [day])
    ).rows
    is_mismatch = F.col("status") != "match"
    if mismatched_days := find_mismatched_days(comparison_df, day):
        day_filter = is_in(source.schema[day], mismatched_days)
        replace_rows(target, day_filter, source.filter(day_filter))

    sum_exprs = [
        exact_decimal_sum(named(name), source.schema[name].dataType).alias(
            f"{name}_after"
        )
        for name in sum_columns
    ]
    after_df = stage(
        compute_group_fingerprints(target.read(), [day], source.columns, sum_exprs)
    ).rows
    mismatch_count = (
        compare_fingerprints(source_fingerprints.rows, after_df, [day])
        .filter(is_mismatch)
        .count()
    )
    source_fingerprints.discard()
    if mismatch_count:
        raise RepairFailedError(
            f"{target.sql_name} still differs on {mismatch_count} days; has the source changed meanwhile?"
        )

    action = (
        F.when(~is_mismatch, "untouched")
        .when(F.col("status") == "missing", "added")
        .when(F.col("status") == "extra", "dropped")
        .otherwise("replaced")
    )
    metrics_df = after_df.drop("fingerprint").withColumnsRenamed(
        {day: "_day", "row_count": "rows_after"}
    )
    return comparison_df.join(
        metrics_df, named(day).eqNullSafe(F.col("_day")), "left"
    ).select(
        named(day),
        action.alias("action"),
        F.col("target_rows").alias("rows_before"),
        *[
            F.coalesce(named(name), F.lit(0).cast(dtype)).alias(name)
            for name, dtype in metrics_df.drop("_day").dtypes
        ],
    )


def upsert_latest(
    target: Table, source: DataFrame, key: str, timestamp_column: str, quarantine: Table
) -> None:
    """Upsert a source with unique keys into the target, which gets the source's schema plus an `action` column.

    Each key is marked `inserted`, `updated` (the source row is strictly newer), `kept` or `deleted` (soft delete).
    Target rows are deduplicated to the latest per key, and those with a null key are quarantined.
    """
    target_df = target.read()
    _add_to_quarantine(
        quarantine,
        target_df.filter(named(key).isNull()).withColumn(
            REASON_COLUMN, F.lit(f"{key} is null")
        ),
    )

    ordering_columns = [
        timestamp_column,
        *[name for name in target_df.columns if name not in (key, timestamp_column)],
    ]
    deduplicated_df = (
        target_df.filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(
            F.max(F.struct([named(name) for name in ordering_columns])).alias("_stored")
        )
    )
    value_fields = [field for field in source.schema if field.name != key]
    incoming_df = source.select(
        named(key),
        F.struct([named(field.name) for field in value_fields]).alias("_offered"),
    )

    old, new = F.col("_stored"), F.col("_offered")
    is_newer = new[timestamp_column].isNotNull() & (
        old[timestamp_column].isNull() | (new[timestamp_column] > old[timestamp_column])
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    merged_columns = {
        field.name: F.when(old.isNull() | is_newer, new[field.name]).otherwise(
            old[field.name].cast(field.dataType)
            if field.name in target_df.columns
            else None
        )
        for field in value_fields
    }
    merged_df = incoming_df.join(deduplicated_df, key, "full").withColumns(
        {**merged_columns, "action": action}
    )
    partition_by = target.partition_column()
    file_format = Parquet(partition_by if partition_by in source.columns else None)
    target.save(
        merged_df.select(*map(named, source.columns), "action"),
        "overwrite",
        file_format,
    )


def _add_to_quarantine(quarantine: Table, df: DataFrame) -> None:
    """Append rows to the quarantine table idempotently, so a retried merge does not create duplicates."""
    if quarantine.exists():
        if df.isEmpty():
            return
        existing_df = quarantine.read().unionByName(
            df.limit(0), allowMissingColumns=True
        )
        df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
        df = existing_df.exceptAll(df).unionByName(df)
    quarantine.save(df, "overwrite")
