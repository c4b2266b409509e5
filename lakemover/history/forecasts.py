"""Load duration and failure risk forecasts, using linear models that Spark fits in a few passes.

Both models train on attempts that started before `cutoff` and score all later ones. A prediction
uses only the training data and the features available before the attempt starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemover.operators.frames import stage
from lakemover.operators.joins import join_lookup
from lakemover.plans.runs import LAKE, MANAGED

# Hours when the source is busy with other workloads.
OFFICE_HOURS = range(8, 18)

# Knots of the piecewise linear fit. Duration is flat for small tables and proportional to size for large ones.
_SIZE_KNOTS_BYTES = (1e5, 1e6, 1e7, 3e7, 1e8, 3e8, 1e9)

# Smoothing prior: at this many attempts, a table's failure rate has the same weight as the global rate.
_PRIOR_ATTEMPTS = 5

# The ridge penalty is divided by the training row count, so short histories are regularized more strongly.
_REGULARIZATION_STRENGTH = 5

_MAX_LOG_DURATION_MS = math.log(2**63)
_TABLE_KEYS = ["database_name", "table_name"]
_PREDICTION_INPUT_COLUMNS = [
    "attempt_id",
    *_TABLE_KEYS,
    "stage",
    "started_at",
    "source_bytes",
    "column_count",
    "lob_columns",
]


def forecast_durations(history: DataFrame, cutoff: date) -> DataFrame:
    """Return `(attempt_id, stage, actual_ms, predicted_ms)` for successful attempts from `cutoff` onward.

    Log duration is modeled as a piecewise linear function of log size for each stage.
    Missing sizes are imputed from earlier loads of the same table.
    """
    successful_df = history.filter(
        (F.col("status") == "ok") & (F.col("elapsed_ms") > 0)
    )
    attempts_df, train_stats = _prepare_features(
        successful_df, cutoff, "elapsed_ms", F.log("elapsed_ms")
    )
    avg_sizes_df = (
        attempts_df.filter("is_training")
        .groupBy(_TABLE_KEYS)
        .agg(F.avg("size").alias("usual_size"))
    )
    features_df = join_lookup(attempts_df, avg_sizes_df, _TABLE_KEYS, "left")

    log_size = F.coalesce("size", "usual_size", F.lit(train_stats["size"]))
    spline_basis = [
        log_size,
        *[
            F.greatest(log_size - math.log(knot), F.lit(0.0))
            for knot in _SIZE_KNOTS_BYTES
        ],
    ]
    covariates = [
        _is_office_hours(),
        F.signum("lobs"),
        F.coalesce("width", F.lit(train_stats["width"])),
    ]
    large_table_weight = F.tanh(spline_basis[len(spline_basis) // 2])
    features = [
        *spline_basis,
        *covariates,
        *[covariate * large_table_weight for covariate in covariates],
    ]
    log_ms = F.lit(train_stats["label"])
    if train_stats["label_spread"]:
        regression = LinearRegression(
            regParam=_REGULARIZATION_STRENGTH / train_stats["attempts"], solver="normal"
        )
        log_ms = _fit_and_score(regression, features_df, features)
    predicted_ms = F.exp(
        F.least(F.greatest(log_ms, F.lit(0.0)), F.lit(_MAX_LOG_DURATION_MS))
    )
    return features_df.filter("NOT is_training").select(
        "attempt_id",
        "stage",
        F.col("elapsed_ms").alias("actual_ms"),
        predicted_ms.alias("predicted_ms"),
    )


def estimate_failure_risks(history: DataFrame, cutoff: date) -> DataFrame:
    """Return `(attempt_id, did_fail, failure_risk)` for completed attempts from `cutoff` onward.

    Fits a logistic regression on stage, table size, column count, LOB column count, time of day,
    and the table's failure rate in previous months.
    """
    completed_df = history.filter(F.col("status").isin("ok", "failed")).withColumn(
        "did_fail", F.col("status") == "failed"
    )
    attempts_df, train_stats = _prepare_features(
        completed_df, cutoff, "did_fail", F.col("did_fail").cast("double")
    )
    if not train_stats["label_spread"]:
        holdout_df = attempts_df.filter("NOT is_training")
        return holdout_df.select(
            "attempt_id", "did_fail", F.lit(train_stats["label"]).alias("failure_risk")
        )

    smoothed_rate = (
        F.col("earlier_failures") + _PRIOR_ATTEMPTS * train_stats["label"]
    ) / (F.col("earlier") + _PRIOR_ATTEMPTS)
    features = [
        F.coalesce("size", F.lit(train_stats["size"])) - train_stats["size"],
        F.coalesce("width", F.lit(train_stats["width"])) - train_stats["width"],
        F.col("lobs"),
        _is_office_hours(),
        F.log(smoothed_rate / train_stats["label"]),
        (F.col("earlier") == 0).cast("double"),
    ]
    features_df = _with_history_features(attempts_df)
    regression = LogisticRegression(
        regParam=max(_REGULARIZATION_STRENGTH / train_stats["attempts"], 3e-3),
        tol=1e-3,
        family="binomial",
    )
    risk = 1 / (1 + F.exp(-_fit_and_score(regression, features_df, features)))
    return features_df.filter("NOT is_training").select(
        "attempt_id", "did_fail", risk.alias("failure_risk")
    )


def _prepare_features(
    history: DataFrame, cutoff: date, target_column: str, label: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Return deduplicated attempts with log-scaled features, and training statistics for imputation and fitting."""
    deduplicated_df = history.select(
        *_PREDICTION_INPUT_COLUMNS, target_column
    ).distinct()
    attempts_df = deduplicated_df.withColumns(
        {
            "is_training": F.col("started_at").cast("date") < F.lit(cutoff),
            "label": label,
            "size": _log_scale("source_bytes"),
            "width": _log_scale("column_count"),
            "lobs": F.coalesce(_log_scale("lob_columns"), F.lit(0.0)),
        }
    )
    train_columns = {
        name: F.when(F.col("is_training"), F.col(name))
        for name in ("label", "size", "width")
    }
    label_range = F.max(train_columns["label"]) - F.min(train_columns["label"])
    averages = {name: F.avg(value) for name, value in train_columns.items()}
    staged = stage(
        attempts_df,
        attempts=F.count_if("is_training"),
        label_spread=label_range,
        **averages,
    )
    return staged.rows, {name: value or 0.0 for name, value in staged.measures.items()}


def _with_history_features(attempts_df: DataFrame) -> DataFrame:
    """Add counts of training attempts and failures in previous months for the same table and stage.

    The attempt's own month is excluded to prevent target leakage.
    """
    month = F.when(
        F.col("is_training"), F.trunc(F.col("started_at").cast("date"), "month")
    ).otherwise(F.lit(date.max))
    keys = [*_TABLE_KEYS, "stage"]
    with_month_df = attempts_df.withColumn("month", month)
    prior_months_window = (
        Window.partitionBy(keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts_df = (
        with_month_df.groupBy(*keys, "month")
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("label").alias("failures"))
        .select(
            *keys,
            "month",
            F.coalesce(F.sum("attempts").over(prior_months_window), F.lit(0)).alias(
                "earlier"
            ),
            F.coalesce(F.sum("failures").over(prior_months_window), F.lit(0)).alias(
                "earlier_failures"
            ),
        )
    )
    return join_lookup(with_month_df, prior_counts_df, [*keys, "month"])


def _fit_and_score(
    estimator: Estimator, attempts_df: DataFrame, base_features: Sequence[Column]
) -> Column:
    """Fit a linear model on the training attempts and return its linear predictor as a Column expression.

    Each base feature has a coefficient shared by all stages, plus an interaction term for the lake stage.
    """
    is_lake, is_managed = (
        (F.col("stage") == name).cast("double") for name in (LAKE, MANAGED)
    )
    features = [
        is_lake,
        is_managed,
        *base_features,
        *[feature * is_lake for feature in base_features],
    ]
    train_data = stage(
        attempts_df.filter("is_training").select(
            "label", F.array(features).alias("features")
        )
    )
    model = estimator.fit(
        train_data.rows.withColumn("features", array_to_vector(F.col("features")))
    )
    train_data.discard()
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )


def _is_office_hours() -> Column:
    return (
        F.hour("started_at").between(OFFICE_HOURS[0], OFFICE_HOURS[-1]).cast("double")
    )


def _log_scale(column_name: str) -> Column:
    return F.when(F.col(column_name) >= 0, F.log1p(column_name))
