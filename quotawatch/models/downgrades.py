"""Predict the probability that a company is downgraded to a lower band next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.months import month_literal, shift_month
from quotawatch.functions.quota import (
    RED,
    band_rank,
    current_band_floor,
    required_saudi_headcount,
)
from quotawatch.models.features import with_history_features
from quotawatch.operators.snapshots import up_to_month
from quotawatch.operators.timelines import adjacent_month_value
from quotawatch.sources.scratch import materialize

_RIDGE_PENALTY = 1e-3
_RISK_STEPS = 10_000


def predict_downgrade(snapshots: DataFrame, month: date) -> DataFrame:
    """Predict the next-month downgrade ``risk`` of each company that is not Red in ``month``.

    A logistic regression is trained on every pair of consecutive months up to ``month``. The actual
    outcome is returned as ``downgraded`` (null if unknown) for evaluation and is never trained on.

    Features are discretized, so the history is aggregated per grid cell in one pass, and the
    regression iterates over a bounded number of weighted cells regardless of history length.
    """
    features = _build_features()
    is_current = F.col("snapshot_month") == month_literal(month)
    cells = materialize(
        with_history_features(up_to_month(snapshots, shift_month(month, 1)))
        .withColumns({"rank": band_rank(), "floor": current_band_floor()})
        .withColumn("downgraded", adjacent_month_value("rank", 1) > F.col("rank"))
        .transform(up_to_month, month)
        .filter(F.col("band") != RED)
        .groupBy(
            *[
                F.when(is_current, F.col(name)).alias(name)
                for name in ("company_id", "band")
            ],
            *[feature.alias(name) for name, feature in features.items()],
            "downgraded",
        )
        .agg(F.count("*").alias("moves"))
    ).withColumn("features", array_to_vector(F.array(*features)))
    train_df = cells.filter(
        F.col("company_id").isNull() & F.col("downgraded").isNotNull()
    )
    scored = _fit_and_predict_risk(cells.dropna(subset="company_id"), train_df)
    return scored.select("company_id", "band", "risk", "downgraded")


def _build_features() -> dict[str, Column]:
    """Build features describing a company's margin above its band floor, scaled from 0 to 1.

    Margins are normalized by the company's typical monthly change and saturate at large values.
    """

    def scaled_margin(pct_col: str, scale: float) -> Column:
        margin = (F.col(pct_col) - F.col("floor") * 100) / F.col("typical_step")
        return F.when(F.col("floor") > 0, F.tanh(margin / scale)).otherwise(1.0)

    def discretize(value: Column, num_bins: int) -> Column:
        return F.rint(value * num_bins) / num_bins

    saudi_surplus = F.col("saudi_headcount") - required_saudi_headcount("floor")
    return {
        "margin_now": discretize(scaled_margin("pct", 1.5), 20),
        "wide_margin_now": discretize(scaled_margin("pct", 6), 10),
        "margin_lately": discretize((1 + scaled_margin("recent_pct", 2)) / 2, 20),
        "margin_usually": discretize((1 + scaled_margin("usual_pct", 2)) / 2, 20),
        "persistence": discretize(F.col("persistence"), 3),
        "nobody_to_spare": ((F.col("floor") > 0) & (saudi_surplus == 0)).cast("double"),
    }


def _fit_and_predict_risk(current_df: DataFrame, train_df: DataFrame) -> DataFrame:
    class_counts = dict(train_df.groupBy("downgraded").sum("moves").collect())
    if len(class_counts) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
        return current_df.withColumn("risk", F.lit(risk))
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="moves")
    model = regression.fit(
        train_df.withColumn("label", F.col("downgraded").cast("double"))
    )
    return model.transform(current_df).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )


def quality(risks: DataFrame) -> DataFrame:
    """Evaluate ``risk`` against ``downgraded`` and return one row of metrics, including ROC AUC.

    The AUC is computed from a histogram of the risks to avoid sorting all companies.
    """
    positives = F.col("falls")
    negatives = F.col("holds")
    histogram = (
        risks.dropna(subset="downgraded")
        .groupBy(F.floor(F.col("risk") * _RISK_STEPS).alias("step"))
        .agg(
            F.count_if("downgraded").alias("falls"),
            F.count_if(~F.col("downgraded")).alias("holds"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "holds_below", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
        )
    )
    num_outcomes = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * F.col("holds_below"))
    return histogram.agg(
        F.zeroifnull(num_outcomes).alias("num_outcomes"),
        F.try_divide(F.sum(positives), num_outcomes).alias("downgrade_rate"),
        F.try_divide(F.sum("risk"), num_outcomes).alias("mean_risk"),
        F.try_divide(concordant_pairs, F.sum(positives) * 1.0 * F.sum(negatives)).alias(
            "roc_area"
        ),
    )
