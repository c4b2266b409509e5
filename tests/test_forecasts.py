"""Evaluate the load duration and failure risk models on held-out attempts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakemover.history import forecasts, queries
from lakemover.history.queries import TRAINING_CUTOFF

MODELS = [
    (forecasts.forecast_durations, "predicted_ms"),
    (forecasts.estimate_failure_risks, "failure_risk"),
]


def attempts(data_dir) -> pd.DataFrame:
    history_df = pd.read_parquet(f"{data_dir}/load_history.parquet").drop_duplicates()
    return history_df.assign(
        is_training=history_df.started_at < pd.Timestamp(TRAINING_CUTOFF)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_forecast_beats_stage_median_baseline(spark, test_data, scale):
    result = queries.load_duration_forecast(spark, str(test_data / scale)).toPandas()
    training_df = attempts(test_data / scale).query(
        "is_training and status == 'ok' and elapsed_ms > 0"
    )
    medians = result.stage.map(training_df.groupby("stage").elapsed_ms.median())
    error, baseline_error = (
        np.log(pred / result.actual_ms).abs().mean()
        for pred in (result.predicted_ms, medians)
    )
    assert error <= 0.35 * baseline_error


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failed_loads_have_higher_risk_scores(spark, test_data, scale):
    result = queries.load_failure_risk(spark, str(test_data / scale)).toPandas()
    failed_risks, ok_risks = (
        result.failure_risk[result.did_fail == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (failed_risks[:, None] > ok_risks).mean() >= 0.75
    assert result.failure_risk.mean() == pytest.approx(result.did_fail.mean(), abs=0.03)


def test_every_holdout_attempt_has_valid_prediction(spark, data_dir):
    holdout_df = attempts(data_dir).query("not is_training")
    durations = queries.load_duration_forecast(spark, data_dir).collect()
    successful_df = holdout_df.query("status == 'ok' and elapsed_ms > 0")
    assert sorted(row.attempt_id for row in durations) == sorted(
        successful_df.attempt_id
    )
    assert all(0 < row.predicted_ms < np.inf for row in durations)

    risks = queries.load_failure_risk(spark, data_dir).collect()
    completed_df = holdout_df.query("status in ('ok', 'failed')")
    assert sorted(row[:2] for row in risks) == sorted(
        zip(completed_df.attempt_id, completed_df.status == "failed")
    )
    assert all(0 <= row.failure_risk <= 1 for row in risks)


@pytest.mark.parametrize(("model", "column"), MODELS)
def test_no_leakage_from_outcomes_or_other_holdout_attempts(
    spark, test_data, model, column
):
    history_df = spark.read.parquet(str(test_data / "sf0.01" / "load_history.parquet"))
    is_holdout = F.col("started_at").cast("date") >= F.lit(TRAINING_CUTOFF)
    outcomes = {
        "status": F.lit("ok"),
        "elapsed_ms": F.lit(1),
        "row_count": F.lit(1),
        "error_text": F.lit("x"),
    }
    holdout_subset_df = history_df.where(is_holdout).where("stage = 'lake'")
    modified_df = history_df.where(~is_holdout).unionByName(
        holdout_subset_df.withColumns(outcomes)
    )

    before, after = (
        dict(model(df, TRAINING_CUTOFF).select("attempt_id", column).collect())
        for df in (history_df, modified_df)
    )
    common_ids = sorted(before.keys() & after.keys())
    assert len(common_ids) > 100
    assert [after[key] for key in common_ids] == pytest.approx(
        [before[key] for key in common_ids], rel=1e-6
    )
