"""Trends in the Saudi share, per sector and for the overall workforce."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import staff_totals, sum_or_zero, weighted_percent
from quotawatch.functions.arithmetic import BASIS_POINTS_PER_UNIT, rounded_ratio
from quotawatch.functions.months import month_literal, month_number
from quotawatch.functions.quota import exact_percent
from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.snapshots import (
    FILING_ORDER,
    SNAPSHOT_KEY,
    filter_months,
    is_well_formed,
    with_register,
)


def sector_monthly_trend(snapshots: DataFrame) -> DataFrame:
    """Compute each sector's monthly share, rank, and month-over-month and year-over-year change."""
    share = F.col("share_bp")
    sector_window = Window.partitionBy("sector_id").orderBy(month_number())
    rank_window = Window.partitionBy("snapshot_month").orderBy(share.desc())

    def change_over(months: int) -> Column:
        return (
            share - F.first(share).over(sector_window.rangeBetween(-months, -months))
        ) / 100

    return (
        snapshots.groupBy("sector_id", "snapshot_month")
        .agg(*staff_totals())
        .withColumn(
            "share_bp",
            rounded_ratio(
                F.col("saudi_workers"), F.col("total_workers"), BASIS_POINTS_PER_UNIT
            ),
        )
        .withColumns(
            {
                "saudi_pct": share / 100,
                "mom_change_pp": change_over(1),
                "yoy_change_pp": change_over(12),
                "sector_rank": F.rank().over(rank_window).cast("bigint"),
            }
        )
        .drop("share_bp")
    )


def trend_decomposition(
    snapshots: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Decompose the change in the overall Saudi percentage into four components per sector.

    ``within_pp`` comes from changes in the share of continuing companies, ``mix_pp`` from changes
    in their workforce weight, and ``entry_pp`` and ``exit_pp`` from companies present in only one
    of the two months. Across all sectors, the components sum to the overall change.

    Every component is linear in a company's weight, which allows a single pass: each month's
    snapshots are summed weighted by headcount, then divided by that month's total workforce.
    """

    def company_pct_in(month: date) -> Column:
        month_pct = F.when(
            F.col("snapshot_month") == month_literal(month), exact_percent()
        )
        return F.max(month_pct).over(Window.partitionBy("company_id"))

    if start_month == end_month:
        raise ValueError("a change needs two different months")
    start_pct = F.col("start_pct")
    end_pct = F.col("end_pct")
    sign = F.when(F.col("snapshot_month") == month_literal(end_month), 1).otherwise(-1)
    coefficients = {
        "within_pp": (end_pct - start_pct) / 2,
        "mix_pp": sign * (end_pct + start_pct) / 2,
        "entry_pp": F.when(start_pct.isNull(), end_pct),
        "exit_pp": F.when(end_pct.isNull(), -start_pct),
    }
    headcount = F.col("total_headcount").cast("double")
    workforce = F.sum("staff").over(Window.partitionBy("snapshot_month"))
    return (
        filter_months(snapshots, start_month, end_month)
        .withColumns(
            {
                "start_pct": company_pct_in(start_month),
                "end_pct": company_pct_in(end_month),
            }
        )
        .groupBy("sector_id", "snapshot_month")
        .agg(
            F.sum(headcount).alias("staff"),
            *[
                sum_or_zero(headcount * coef).alias(name)
                for name, coef in coefficients.items()
            ],
        )
        .withColumn("workforce", workforce)
        .groupBy("sector_id")
        .agg(
            *[
                F.sum(F.col(name) / F.col("workforce")).alias(name)
                for name in coefficients
            ]
        )
    )


def trend_as_known(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    days_after: Sequence[int],
) -> DataFrame:
    """Compute point-in-time monthly totals as of each ``days_after`` cutoff past month end.

    A filing is valid from the first cutoff after it until the first cutoff after a newer filing.
    Filings are aggregated by validity interval, so only the aggregates are exploded per cutoff.
    """
    cutoffs = sorted(set(days_after))
    sentinel_cutoff = cutoffs[-1] + 1
    delay = F.datediff(
        F.col("filed_at").cast("date"), F.add_months("snapshot_month", 1)
    )
    valid_from = F.coalesce(
        *[F.when(delay < days, days) for days in cutoffs], F.lit(sentinel_cutoff)
    )
    versions = get_latest_per_key(
        headcounts.filter(is_well_formed()).withColumn("stands_from", valid_from),
        [*SNAPSHOT_KEY, "stands_from"],
        FILING_ORDER,
    )
    version_window = Window.partitionBy(SNAPSHOT_KEY).orderBy("stands_from")
    interval_totals = (
        with_register(versions, companies, sectors)
        .withColumn(
            "stands_until",
            F.lead("stands_from", 1, sentinel_cutoff).over(version_window),
        )
        .groupBy("snapshot_month", "stands_from", "stands_until")
        .agg(F.count("*").alias("num_companies"), *staff_totals())
    )
    is_valid = F.col("days_after").between(
        F.col("stands_from"), F.col("stands_until") - 1
    )
    metric_cols = ["num_companies", "total_workers", "saudi_workers"]
    return (
        interval_totals.withColumn(
            "days_after", F.explode(F.lit(cutoffs).cast("array<bigint>"))
        )
        .groupBy("snapshot_month", "days_after")
        .agg(
            *[
                sum_or_zero(F.when(is_valid, F.col(name))).alias(name)
                for name in metric_cols
            ]
        )
        .withColumn("monthly_saudi_pct", weighted_percent(2))
    )
