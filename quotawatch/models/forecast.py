"""Forecast each company's Saudi percentage a few months ahead."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import month_literal, shift_month
from quotawatch.models.features import with_history_features
from quotawatch.operators.snapshots import (
    SNAPSHOT_KEY,
    company_month_window,
    filter_months,
    up_to_month,
)
from quotawatch.sources.scratch import materialize

# Shrinks the coefficients towards a no-change forecast when training data is scarce.
_RIDGE_PENALTY = 10.0


def forecast_share(snapshots: DataFrame, month: date, months_ahead: int) -> DataFrame:
    """Forecast the next ``months_ahead`` months for each company with a snapshot of ``month``.

    A single company has too little history for its own model, so one pooled regression is fitted
    per forecast horizon. It estimates reversion to the recent and long-run means and continuation
    of the trend, each interacted with the persistence of the company's changes.
    Data after ``month`` is never trained on; ``actual_pct`` is included for evaluation.
    """
    pct = F.col("pct")
    window = company_month_window("month_number")
    base_features = {
        "to_recent": F.col("recent_pct") - pct,
        "to_usual": F.col("usual_pct") - pct,
        "slope": F.col("slope"),
        "persistence": F.col("persistence"),
    }
    future_pcts = [
        F.first(pct).over(window.rangeBetween(n, n)) for n in range(1, months_ahead + 1)
    ]
    origins = materialize(
        with_history_features(up_to_month(snapshots, shift_month(month, months_ahead)))
        .select(
            *SNAPSHOT_KEY,
            pct,
            *[
                feature.cast("float").alias(name)
                for name, feature in base_features.items()
            ],
            F.array(future_pcts).alias("later"),
        )
        .transform(up_to_month, month)
    )
    examples = origins.select(
        "*", F.posexplode("later").alias("skipped", "actual_pct")
    ).withColumn("forecast_month", F.add_months("snapshot_month", F.col("skipped") + 1))

    main_effects = [
        F.col(name).cast("double") for name in ("to_recent", "to_usual", "slope")
    ]
    features = [
        F.lit(1.0),
        *main_effects,
        *[term * F.col("persistence") for term in main_effects],
    ]
    is_past = F.col("forecast_month") <= month_literal(month)
    train_df = examples.filter(is_past & F.col("actual_pct").isNotNull())
    predicted_changes = [
        F.when(
            F.col("skipped") == horizon_index,
            sum(w * x for w, x in zip(weights, features)),
        )
        for horizon_index, weights in _fit_ridge(
            train_df, "skipped", features, F.col("actual_pct") - pct
        ).items()
    ]
    forecast = pct + F.coalesce(*predicted_changes, F.lit(0.0))
    return filter_months(examples, month).select(
        "company_id",
        "forecast_month",
        pct.alias("last_pct"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)).alias("forecast_pct"),
        "actual_pct",
    )


def _fit_ridge(
    df: DataFrame, group_col: str, features: list[Column], target: Column
) -> dict[int, list[float]]:
    """Fit ridge regression weights per ``group_col`` value, from a single-pass Gram matrix."""
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.groupBy(group_col).agg(
        *[F.sum(columns[i] * columns[j]) for i, j in pairs]
    )
    weights = {}
    for group, *values in sums.collect():
        gram_matrix = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, values):
            gram_matrix[i, j] = gram_matrix[j, i] = value
        regularized = gram_matrix[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features))
        weights[group] = np.linalg.solve(regularized, gram_matrix[:-1, -1]).tolist()
    return weights


def errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a no-change baseline for each forecast month."""
    actual = F.col("actual_pct")
    return forecasts.groupBy("forecast_month").agg(
        F.count(actual).alias("num_outcomes"),
        F.sqrt(F.avg((F.col("forecast_pct") - actual) ** 2)).alias("forecast_rmse"),
        F.sqrt(F.avg((F.col("last_pct") - actual) ** 2)).alias("no_change_rmse"),
    )
