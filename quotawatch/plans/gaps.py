"""Workforce planning jobs: hire gaps and margins to the band thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import PREVIOUS_MONTH, REPORT_MONTH
from quotawatch.operators import gaps, ownership
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.inputs import read_input


def routes_to_green(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compute the replacements, new hires or expatriate exits a company needs to reach Green."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return gaps.routes_to_green(snapshots, month)


def band_margins(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compute each company's headcount gap to a higher band and margin within its current band."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return gaps.band_margins(snapshots, month)


def gap_concentration(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Rank companies by descending hire gap, with their cumulative share of the total gap."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return gaps.gap_concentration(snapshots, month)


def hire_budget_plan(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    budget_share: float = 0.25,
) -> DataFrame:
    """Select companies to fund, maximizing the number that reach Green on each sector's budget."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return gaps.hire_budget_plan(snapshots, month, budget_share)


def downgrade_watchlist(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    previous_month: date = PREVIOUS_MONTH,
    margin_pp: float = 2.0,
) -> DataFrame:
    """Find companies whose share fell to just above the floor of their current band."""
    snapshots = read_snapshots(spark, data_dir)
    return gaps.downgrade_watchlist(snapshots, month, previous_month, margin_pp)


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    max_shift_pp: int = 5,
) -> DataFrame:
    """Compute non-compliance and hire gap per sector for a range of shifts in the Green floor."""
    shifts = range(-max_shift_pp, max_shift_pp + 1)
    snapshots = read_snapshots(spark, data_dir, month=month)
    return gaps.threshold_sensitivity(snapshots, month, shifts)


def group_hire_gap(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compute each company group's hire gap, with and without staff transfers between members."""
    owners = read_input(spark, data_dir, "company_owners")
    return ownership.group_hire_gap(read_snapshots(spark, data_dir), owners, month)
