"""Predefined reports and forecasts over the `load_history` table in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemover.history import forecasts, reports
from lakemover.sources.folder import read_parquet_table

TRAINING_CUTOFF = date(2024, 10, 1)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timings, table and row counts, and overall outcome of each past run."""
    return reports.summarise_runs(_read_load_history(spark, data_dir))


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past loads whose managed and lake row counts do not reconcile."""
    return reports.find_stage_count_mismatches(_read_load_history(spark, data_dir))


def pending_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables with incomplete loads and the stage to resume each from."""
    return reports.find_pending_loads(_read_load_history(spark, data_dir))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reloads that reported success despite a sharp drop or spike in row count."""
    return reports.detect_row_count_drift(_read_load_history(spark, data_dir))


def load_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each load since `TRAINING_CUTOFF`."""
    return forecasts.forecast_durations(
        _read_load_history(spark, data_dir), TRAINING_CUTOFF
    )


def load_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated failure risk and actual outcome of each load since `TRAINING_CUTOFF`."""
    return forecasts.estimate_failure_risks(
        _read_load_history(spark, data_dir), TRAINING_CUTOFF
    )


def _read_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "load_history")
