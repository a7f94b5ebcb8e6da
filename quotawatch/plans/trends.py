"""Time series analysis jobs for companies and sectors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import REPORT_MONTH, START_MONTH
from quotawatch.operators import flows, timelines, trends
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.inputs import read_core


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's missing months, forward-filled with its last headcounts and band."""
    return timelines.fill_missing_months(read_snapshots(spark, data_dir))


def rolling_band(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Compute each snapshot's band from the company's headcounts over a trailing window."""
    return timelines.rolling_band(read_snapshots(spark, data_dir), months)


def company_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize months in each band, band changes and standing per company and year."""
    return timelines.company_year_scorecard(read_snapshots(spark, data_dir))


def company_trend_lines(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Fit a linear trend to each company's Saudi share to separate sustained change from noise."""
    return timelines.company_trend_lines(read_snapshots(spark, data_dir), month)


def band_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-month band transition matrix for each sector."""
    return timelines.band_transition_matrix(read_snapshots(spark, data_dir))


def band_outlook(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast company counts per sector and band from historical transition rates."""
    return timelines.band_outlook(read_snapshots(spark, data_dir), month, months_ahead)


def noncompliance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's spells of consecutive months below Green."""
    return timelines.noncompliance_spells(read_snapshots(spark, data_dir)).drop(
        "sector_id"
    )


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of non-compliance spells for each sector."""
    return timelines.recovery_curve(
        timelines.noncompliance_spells(read_snapshots(spark, data_dir))
    )


def job_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Saudi and expatriate job gains and losses per sector and month."""
    return flows.job_flows(read_snapshots(spark, data_dir))


def band_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each band change to Saudi headcount, expatriate headcount or both."""
    return flows.band_change_causes(read_snapshots(spark, data_dir))


def sector_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's monthly share, month-over-month and year-over-year change, and rank."""
    return trends.sector_monthly_trend(read_snapshots(spark, data_dir))


def trend_decomposition(
    spark: SparkSession,
    data_dir: str,
    start_month: date = START_MONTH,
    end_month: date = REPORT_MONTH,
) -> DataFrame:
    """Decompose the change in overall Saudi share into hiring, size, entry and exit effects."""
    return trends.trend_decomposition(
        read_snapshots(spark, data_dir), start_month, end_month
    )


def trend_as_known(
    spark: SparkSession, data_dir: str, days_after: Sequence[int] = (5, 15, 30, 60, 90)
) -> DataFrame:
    """Return each month's point-in-time metrics as of ``days_after`` days past month end."""
    return trends.trend_as_known(*read_core(spark, data_dir), days_after)
