"""The sixteen standard reports.

Each report reads the raw inputs directly, or the stored tables if ``store_dir`` is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import PREVIOUS_MONTH, REPORT_MONTH, START_MONTH
from quotawatch.operators import reports
from quotawatch.plans.common import read_snapshots


def headcount_snapshot(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return total, Saudi and expatriate headcount per company."""
    return reports.headcount_snapshot(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def workforce_by_city(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return company count, headcount and weighted Saudi share per city."""
    return reports.workforce_by_city(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def largest_employers(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    limit: int = 5,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` companies by headcount."""
    snapshots = read_snapshots(spark, data_dir, store_dir, month)
    return reports.largest_employers(snapshots, month, limit)


def company_bands(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each company's Saudi share and band."""
    return reports.company_bands(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def band_distribution(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the count and percentage of companies in each band."""
    return reports.band_distribution(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def sector_benchmark(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the mean, minimum and maximum Saudi share of the companies in each sector."""
    return reports.sector_benchmark(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def hire_gap(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the number of Saudi hires each Yellow or Red company needs to reach Green."""
    return reports.hire_gap(read_snapshots(spark, data_dir, store_dir, month), month)


def downgrade_risk(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    previous_month: date = PREVIOUS_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return companies whose share fell month over month, flagged if near the Yellow threshold."""
    return reports.downgrade_risk(
        read_snapshots(spark, data_dir, store_dir), month, previous_month
    )


def compliance_summary(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the count and percentage of compliant and non-compliant companies."""
    return reports.compliance_summary(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def workforce_by_sector(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Return total, Saudi and expatriate headcount and weighted Saudi share per sector."""
    return reports.workforce_by_sector(
        read_snapshots(spark, data_dir, store_dir, month), month
    )


def sector_noncompliance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count company-months below Green and affected companies per sector over the full history."""
    return reports.sector_noncompliance(read_snapshots(spark, data_dir, store_dir))


def sector_compliance_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the percentage of compliant company-months per sector over the full history."""
    return reports.sector_compliance_rate(read_snapshots(spark, data_dir, store_dir))


def monthly_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return overall headcount and weighted Saudi share per month."""
    return reports.monthly_trend(read_snapshots(spark, data_dir, store_dir))


def company_mom_change(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each snapshot's change in Saudi share since the company's previous snapshot."""
    return reports.company_mom_change(read_snapshots(spark, data_dir, store_dir))


def band_movement(
    spark: SparkSession,
    data_dir: str,
    start_month: date = START_MONTH,
    end_month: date = REPORT_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Classify each company's band as improved, declined or unchanged between two months."""
    return reports.band_movement(
        read_snapshots(spark, data_dir, store_dir), start_month, end_month
    )


def best_worst_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the month and value of each company's highest and lowest Saudi share."""
    return reports.best_worst_month(read_snapshots(spark, data_dir, store_dir))
