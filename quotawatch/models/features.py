"""Point-in-time features of a company's Saudi share history. No feature uses future months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.months import month_number
from quotawatch.functions.quota import exact_percent
from quotawatch.operators.snapshots import company_month_window

# Assumed monthly change, in percentage points, for a company with no history.
_PRIOR_STEP_PP = 1.0


def with_history_features(snapshots: DataFrame) -> DataFrame:
    """Add features to each snapshot that summarize the company's history up to that month.

    * ``month_number``: the sequential month index used to sort each company's rows.
    * ``pct``: the unrounded Saudi percentage.
    * ``recent_pct``, ``usual_pct``: its mean over the last three snapshots, and over all to date.
    * ``typical_step``: the root mean square of its monthly changes.
    * ``slope``: its trend per month, shrunk towards 0 when the history is short.
    * ``persistence``: near 1 if changes persist, near 0 if it fluctuates around a constant mean.
    """
    # Spark re-sorts for each window ordered by an expression, but sorts only once for a column.
    window = company_month_window("month_number")
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pct = F.col("pct")
    num_snapshots = F.count("*").over(expanding_window)
    sum_squared_steps = F.zeroifnull(F.sum(F.col("step") ** 2).over(expanding_window))
    slope = F.covar_pop(pct, month_number()).over(expanding_window) / (
        F.var_pop(month_number()).over(expanding_window) + 10
    )
    persistence = 1 - F.try_divide(
        sum_squared_steps, 2 * num_snapshots * F.var_pop(pct).over(expanding_window)
    )
    return (
        snapshots.withColumns({"pct": exact_percent(), "month_number": month_number()})
        .withColumn("step", pct - F.lag(pct).over(window))
        .withColumns(
            {
                "recent_pct": F.avg(pct).over(
                    window.rowsBetween(-2, Window.currentRow)
                ),
                "usual_pct": F.avg(pct).over(expanding_window),
                "typical_step": F.sqrt(
                    (sum_squared_steps + _PRIOR_STEP_PP**2) / num_snapshots
                ),
                "slope": slope,
                "persistence": F.greatest(persistence, F.lit(0.0)),
            }
        )
        .drop("step")
    )
