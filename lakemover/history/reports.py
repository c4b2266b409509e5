"""Run history reports. Each table's latest attempt is found by aggregation to avoid sorting its attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemover.functions.aggregates import sum_or_zero
from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup
from lakemover.operators.ordering import with_lag
from lakemover.plans.runs import LAKE, MANAGED, TableFeatures, read_run_log
from lakemover.tables import Lake

_TABLE_KEYS = ["database_name", "table_name"]
_ORDER_COLUMNS = ["started_at", "attempt_id"]


def read_lake_history(lake: Lake) -> DataFrame:
    """Read the attempts in a lake's run log, in the schema expected by the reports and forecasts."""
    steps_df = (
        read_run_log(lake)
        .select("run_id", F.inline("steps"))
        .filter(F.col("status") != "skipped")
    )
    return steps_df.select(
        F.xxhash64("run_id", *_TABLE_KEYS, "stage").alias("attempt_id"),
        "run_id",
        *_TABLE_KEYS,
        "stage",
        "status",
        "started_at",
        *TableFeatures._fields,
        "row_count",
        (F.col("seconds") * 1000).cast("long").alias("elapsed_ms"),
        F.col("error").alias("error_text"),
    )


def summarise_runs(history: DataFrame) -> DataFrame:
    """Return each run's timings, promoted table and row counts, and whether all its tables were promoted."""
    elapsed = F.greatest("elapsed_ms", F.lit(0)) * F.expr("INTERVAL '0.001' SECOND")
    tables_df = history.groupBy("run_id", *_TABLE_KEYS).agg(
        F.min("started_at").alias("started_at"),
        F.max(F.col("started_at") + elapsed).alias("ended_at"),
        F.count_distinct(
            F.when(F.col("status") == "failed", F.col("attempt_id"))
        ).alias("failed_attempts"),
        _latest_attempt(F.col("stage") == MANAGED, "status", "row_count").alias(
            "promotion"
        ),
    )
    is_promoted = F.col("promotion.status").eqNullSafe("ok")
    return tables_df.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        (F.max("ended_at") - F.min("started_at"))
        .cast("long")
        .alias("duration_seconds"),
        F.count(F.lit(1)).alias("table_count"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.count_if(is_promoted).alias("promoted_tables"),
        sum_or_zero(F.when(is_promoted, F.col("promotion.row_count"))).alias(
            "promoted_rows"
        ),
        F.bool_and(is_promoted).alias("succeeded"),
    )


def find_stage_count_mismatches(history: DataFrame) -> DataFrame:
    """Find loads that were never promoted, or whose managed and lake row counts differ or are missing."""
    loads_df = (
        history.filter(F.col("status") == "ok")
        .groupBy("run_id", *_TABLE_KEYS)
        .agg(
            *[
                _latest_attempt(F.col("stage") == name, "row_count").alias(name)
                for name in (LAKE, MANAGED)
            ]
        )
        .filter(F.col(LAKE).isNotNull())
    )
    lake_rows = F.col(LAKE)["row_count"]
    managed_rows = F.col(MANAGED)["row_count"]
    finding = (
        F.when(F.col(MANAGED).isNull(), "not_promoted")
        .when(lake_rows.isNull() | managed_rows.isNull(), "uncounted")
        .when(managed_rows > lake_rows, "rows_gained")
        .when(managed_rows < lake_rows, "rows_lost")
    )
    return loads_df.filter(finding.isNotNull()).select(
        "run_id",
        *_TABLE_KEYS,
        lake_rows.alias("lake_rows"),
        managed_rows.alias("managed_rows"),
        finding.alias("finding"),
    )


def find_pending_loads(history: DataFrame) -> DataFrame:
    """Find incomplete table loads, with the resume stage, latest attempt and consecutive unsuccessful attempt count."""
    attempts_df = history.filter(F.col("stage").isin(LAKE, MANAGED))
    tables_df = attempts_df.groupBy(_TABLE_KEYS).agg(
        *[
            _latest_attempt(F.col("stage") == name, "status", "error_text").alias(name)
            for name in (LAKE, MANAGED)
        ],
        _latest_attempt(F.col("status") == "ok").alias("last_ok"),
    )
    lake_attempt = F.col(LAKE)
    managed_attempt = F.col(MANAGED)
    is_promoted = (managed_attempt > lake_attempt) & (managed_attempt["status"] == "ok")
    resume_stage = F.when(~lake_attempt["status"].eqNullSafe("ok"), LAKE).when(
        ~is_promoted.eqNullSafe(True), MANAGED
    )
    last_attempt = F.greatest(lake_attempt, managed_attempt)
    pending_df = stage(
        tables_df.filter(resume_stage.isNotNull()).select(
            *_TABLE_KEYS,
            resume_stage.alias("resume_at"),
            last_attempt["attempt_id"].alias("last_attempt_id"),
            last_attempt["status"].alias("last_status"),
            last_attempt["error_text"].alias("last_error"),
            "last_ok",
        )
    ).rows

    unsuccessful_df = attempts_df.filter(F.col("status") != "ok").select(
        *_TABLE_KEYS, *_ORDER_COLUMNS
    )
    streaks_df = (
        join_lookup(
            unsuccessful_df, pending_df.select(*_TABLE_KEYS, "last_ok"), _TABLE_KEYS
        )
        .filter(
            F.col("last_ok").isNull() | (F.struct(*_ORDER_COLUMNS) > F.col("last_ok"))
        )
        .groupBy(_TABLE_KEYS)
        .agg(F.count_distinct("attempt_id").alias("unsuccessful_streak"))
    )
    return (
        pending_df.drop("last_ok")
        .join(streaks_df, _TABLE_KEYS, "left")
        .fillna(0, ["unsuccessful_streak"])
    )


def detect_row_count_drift(history: DataFrame) -> DataFrame:
    """Find successful lake loads whose row count dropped to zero or changed by over 50% from the previous load."""
    loads_df = history.filter(
        (F.col("stage") == LAKE) & (F.col("status") == "ok") & (F.col("row_count") >= 0)
    )
    counts_df = loads_df.select(*_TABLE_KEYS, *_ORDER_COLUMNS, "row_count").distinct()
    row_count = F.col("row_count")
    prev_count = F.col("previous_rows")
    # Subtract rather than multiply to keep the comparisons exact for counts of any size.
    finding = (
        F.when((row_count == 0) & (prev_count > 0), "emptied")
        .when(row_count < prev_count - row_count, "shrank")
        .when(row_count - prev_count > F.shiftright(prev_count, 1), "jumped")
    )
    lagged_df = with_lag(
        counts_df, _TABLE_KEYS, _ORDER_COLUMNS, "row_count", "previous_rows"
    )
    return lagged_df.filter(finding.isNotNull()).select(
        "attempt_id", *_TABLE_KEYS, prev_count, row_count, finding.alias("finding")
    )


def _latest_attempt(condition: Column, *columns: str) -> Column:
    """Return the start time, ID and given columns of the latest attempt matching `condition`, or null if none does."""
    return F.max(F.when(condition, F.struct(*_ORDER_COLUMNS, *columns)))
