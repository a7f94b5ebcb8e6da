"""Headcount gaps and margins for reaching or staying in a band."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import sum_or_zero
from quotawatch.functions.arithmetic import (
    BASIS_POINTS_PER_UNIT,
    to_basis_points,
    percentage_point_change,
    scaled_ceil,
    scaled_floor,
)
from quotawatch.functions.quota import (
    PLATINUM_FLOOR,
    RED,
    band_floors,
    classify_band,
    band_rank,
    is_below_green,
    current_band_floor,
    required_saudi_headcount,
    saudi_ratio,
    saudi_shortfall,
)
from quotawatch.operators.ordering import with_running_totals
from quotawatch.operators.snapshots import compare_months, filter_months


def routes_to_green(snapshots: DataFrame, month: date) -> DataFrame:
    """Compute the minimum replacements, added hires or expatriate exits needed to reach Green.

    Returns one row per Yellow or Red company. Infeasible options are null: exits do not help a
    company without Saudi staff, and hiring never reaches a floor of 100%.
    """
    total = F.col("total_headcount")
    saudi = F.col("saudi_headcount")
    green_bp = to_basis_points(F.col("green_threshold"))
    # The smallest compliant total with the expatriate headcount held fixed, and the largest
    # compliant total with the Saudi headcount held fixed.
    total_after_hires = scaled_ceil(
        total - saudi, BASIS_POINTS_PER_UNIT, BASIS_POINTS_PER_UNIT - green_bp
    )
    total_after_exits = scaled_floor(saudi, BASIS_POINTS_PER_UNIT, green_bp)
    return (
        filter_months(snapshots, month)
        .filter(is_below_green())
        .select(
            "company_id",
            "band",
            saudi_shortfall().alias("replacements"),
            F.when(green_bp < BASIS_POINTS_PER_UNIT, total_after_hires - total).alias(
                "added_hires"
            ),
            F.when(
                (saudi > 0) & (green_bp <= BASIS_POINTS_PER_UNIT),
                total - total_after_exits,
            ).alias("expat_exits"),
        )
    )


def band_margins(snapshots: DataFrame, month: date) -> DataFrame:
    """Compute each company's gap to a better band and its headroom in the current band.

    Floors are not necessarily in band order, so the next band is the one with the nearest floor,
    which may skip bands. ``expat_headroom`` is null when unlimited.
    """
    total = F.col("total_headcount")
    saudi = F.col("saudi_headcount")
    better_band_floors = [
        F.when(F.col("rank") > rank, floor)
        for rank, floor in enumerate(band_floors(), start=1)
    ]
    floor_bp = to_basis_points(F.col("floor"))
    max_total = F.when(
        floor_bp > 0, scaled_floor(saudi, BASIS_POINTS_PER_UNIT, floor_bp)
    )
    return (
        filter_months(snapshots, month)
        .withColumns({"rank": band_rank(), "floor": current_band_floor()})
        .withColumn("next_floor", F.least(*better_band_floors))
        .withColumn("next_saudi", required_saudi_headcount("next_floor"))
        .select(
            "company_id",
            "band",
            classify_band(F.col("next_saudi") / total).alias("next_band"),
            (F.col("next_saudi") - saudi).alias("saudi_to_next"),
            F.least(saudi - required_saudi_headcount("floor"), saudi).alias(
                "spare_saudi"
            ),
            (max_total - total).alias("expat_headroom"),
        )
    )


def _get_hire_gaps(snapshots: DataFrame, month: date) -> DataFrame:
    below_green = filter_months(snapshots, month).filter(is_below_green())
    return below_green.select(
        "company_id", "sector_id", saudi_shortfall().alias("hire_gap")
    )


def gap_concentration(snapshots: DataFrame, month: date) -> DataFrame:
    """Rank Yellow and Red companies by descending hire gap, with the cumulative share of the gap."""
    ranked = with_running_totals(
        _get_hire_gaps(snapshots, month).drop("sector_id"),
        {"gap_rank": F.lit(1), "cumulative_gap": F.col("hire_gap")},
        order=[F.desc("hire_gap"), "company_id"],
    )
    cumulative_pct = F.col("cumulative_gap") * 100.0 / F.col("cumulative_gap_final")
    return ranked.select(
        "company_id",
        "hire_gap",
        "gap_rank",
        "cumulative_gap",
        cumulative_pct.alias("cumulative_pct"),
    )


def hire_budget_plan(
    snapshots: DataFrame, month: date, budget_share: float
) -> DataFrame:
    """Select the companies to fund when each sector can pay for ``budget_share`` of its hire gap.

    Closing the smallest gaps first maximizes the number of companies that reach Green.
    """
    ranked = with_running_totals(
        _get_hire_gaps(snapshots, month),
        {"hires_spent": F.col("hire_gap")},
        order=["hire_gap", "company_id"],
        within=["sector_id"],
    )
    budget = scaled_floor(
        F.col("hires_spent_final"),
        round(budget_share * BASIS_POINTS_PER_UNIT),
        BASIS_POINTS_PER_UNIT,
    )
    return ranked.select(
        "company_id",
        "sector_id",
        "hire_gap",
        "hires_spent",
        budget.alias("sector_budget"),
    ).filter(F.col("hires_spent") <= F.col("sector_budget"))


def downgrade_watchlist(
    snapshots: DataFrame, month: date, previous_month: date, margin_pp: float
) -> DataFrame:
    """Find companies whose share fell to less than ``margin_pp`` points above their band's floor."""
    share = F.col("saudi_pct")
    previous_share = F.col("before.saudi_pct")
    floor = F.col("floor")
    return (
        compare_months(snapshots, previous_month, month)
        .filter((share < previous_share) & (F.col("band") != RED))
        .withColumn("floor", current_band_floor())
        .select(
            "company_id",
            "band",
            (to_basis_points(share) / 100).alias("saudi_pct"),
            (to_basis_points(floor) / 100).alias("floor_pct"),
            percentage_point_change(floor, share).alias("margin_pp"),
            percentage_point_change(previous_share, share).alias("mom_change_pp"),
        )
        .filter(F.col("margin_pp") < margin_pp)
    )


def threshold_sensitivity(
    snapshots: DataFrame, month: date, shifts_pp: Sequence[int]
) -> DataFrame:
    """Compute the non-compliant count and hire gap per sector for each shift of the Green floor.

    Scenarios are exploded and partially aggregated in the same task, so only totals are shuffled.
    """
    shifted_bp = to_basis_points(F.col("green_threshold")) + F.col("shift_pp") * 100
    shifted_floor = (
        F.greatest(F.least(shifted_bp, F.lit(BASIS_POINTS_PER_UNIT)), F.lit(0))
        / BASIS_POINTS_PER_UNIT
    )
    is_below_floor = saudi_ratio() < F.least("trial_floor", F.lit(PLATINUM_FLOOR))
    return (
        filter_months(snapshots, month)
        .withColumn("shift_pp", F.explode(F.lit(list(shifts_pp)).cast("array<bigint>")))
        .withColumn("trial_floor", shifted_floor)
        .groupBy("sector_id", "shift_pp")
        .agg(
            F.count("*").alias("num_companies"),
            F.count_if(is_below_floor).alias("num_short"),
            sum_or_zero(F.when(is_below_floor, saudi_shortfall("trial_floor"))).alias(
                "total_hire_gap"
            ),
        )
    )
