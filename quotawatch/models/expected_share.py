"""Estimate a company's expected Saudi share from its sector, city and size.

The model has one additive effect per sector, per city and per size label, fitted by ordinary least
squares. Cities and labels are free text with unbounded cardinality, so the normal equations are
stored as a DataFrame and solved by the conjugate gradient method. Each vector is a column of a
DataFrame with one row per factor level.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import sum_or_zero
from quotawatch.functions.quota import exact_percent
from quotawatch.operators.benchmarks import PROFILE_COLUMNS
from quotawatch.operators.skew import find_hot_keys, salted_join
from quotawatch.operators.snapshots import filter_months
from quotawatch.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
)

MAX_PASSES = 500

# Converged once every level's fitted mean is within this many percentage points of its actual mean.
_TOLERANCE = 1e-9


def expected_share(
    snapshots: DataFrame, month: date, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``company_id, saudi_pct, expected_pct`` for every snapshot of ``month``.

    Strings are matched exactly, and a null city or size is treated as a separate level. Raises
    ``ArithmeticError`` if the fit does not converge within ``max_passes`` iterations.
    """

    def fit() -> DataFrame:
        companies = materialize(
            filter_months(snapshots, month).select(
                "company_id",
                exact_percent().alias("saudi_pct"),
                _factor_levels().alias("profile"),
            )
        )
        cells = companies.groupBy("profile").agg(
            F.count("*").alias("members"), F.sum("saudi_pct").alias("total")
        )
        cells = materialize(cells).withColumn("level", F.explode("profile"))
        effects = salted_join(cells, _solve_level_effects(cells, max_passes), "level")
        fitted = effects.groupBy("profile").agg(
            F.round(F.sum("effect"), 4).alias("expected_pct")
        )
        return salted_join(companies, fitted, "profile").drop("profile")

    return materialize_result(fit)


def _factor_levels() -> Column:
    """Encode sector, city and size as ``factor=value`` strings, or just ``factor`` for a null."""
    return F.array(
        [F.concat_ws("=", F.lit(factor), factor) for factor in PROFILE_COLUMNS]
    )


def _solve_level_effects(cells: DataFrame, max_passes: int) -> DataFrame:
    """Solve for each level's ``effect``, with one join and sum over level pairs per iteration."""
    pairs = cells.withColumn("row", F.explode("profile")).groupBy("row", "level")
    pairs = materialize(pairs.agg(F.sum("members").alias("together")))
    hot_keys = find_hot_keys(pairs, "level")
    checkpointer = IterationCheckpointer(cells.sparkSession)
    vector_cols = ["weight", "effect", "gap", "direction"]
    weight, effect, residual, direction, matvec = map(F.col, [*vector_cols, "image"])

    mean = F.sum("total") / F.sum("members")
    state = cells.groupBy("level").agg(F.sum("members"), F.lit(0.0), mean, mean)
    state = state.toDF("level", *vector_cols)
    diagonal = [
        F.max(F.when(F.col("row") == F.col("level"), F.col(name)))
        for name in vector_cols
    ]
    matvec_expr = F.sum(F.col("together") * direction) / diagonal[0]
    dot_operands = [
        (residual, residual),
        (direction, matvec),
        (residual, matvec),
        (matvec, matvec),
    ]
    metrics = [
        F.max(F.abs(residual)),
        *[sum_or_zero(weight * left * right) for left, right in dot_operands],
    ]
    for _ in range(max_passes):
        grouped = salted_join(pairs, state, "level", "inner", hot_keys).groupBy("row")
        state = checkpointer.advance(
            grouped.agg(*diagonal, matvec_expr).toDF("level", *vector_cols, "image")
        )
        max_residual, residual_sq_norm, curvature, cross_term, matvec_sq_norm = (
            state.agg(*metrics).first()
        )
        if max_residual is None or max_residual <= _TOLERANCE:
            return state.select("level", "effect")
        alpha = residual_sq_norm / curvature
        beta = max(0.0, 1 - (2 * cross_term - alpha * matvec_sq_norm) / curvature)
        state = state.withColumns(
            {"effect": effect + alpha * direction, "gap": residual - alpha * matvec}
        )
        state = state.withColumn("direction", residual + beta * direction)
    raise ArithmeticError(f"the fit is unfinished after {max_passes} passes")
