"""Jobs that compare companies with their peers, and sectors with each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import REPORT_MONTH
from quotawatch.operators import benchmarks, sketches
from quotawatch.plans.common import publish, read_snapshots
from quotawatch.sources.inputs import read_input
from quotawatch.sources.tables import NONCOMPLIANCE_SKETCHES


def peer_benchmark(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compare each company's share with its sector's mean and median, and rank it in the sector."""
    sectors = read_input(spark, data_dir, "sectors")
    return benchmarks.peer_benchmark(read_snapshots(spark, data_dir), sectors, month)


def employer_extremes_by_sector(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH, places: int = 5
) -> DataFrame:
    """Return the largest and smallest employers in each sector."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return benchmarks.employer_extremes_by_sector(snapshots, month, places)


def sector_vs_size_effect(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Measure the variance in company shares explained by each of sector, size and city."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return benchmarks.sector_vs_size_effect(snapshots, month)


def size_share_correlation(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compute the correlation between employer size and Saudi share per sector."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return benchmarks.size_share_correlation(snapshots, month)


def compliance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly headcount and compliance by city, sector and size, with all subtotals."""
    return benchmarks.compliance_cube(read_snapshots(spark, data_dir))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of company shares per sector and month."""
    return sketches.share_quantiles(read_snapshots(spark, data_dir))


def approx_noncompliant_companies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct companies below Green per sector and quarter from stored sketches."""
    sketches_df = sketches.noncompliance_sketches(read_snapshots(spark, data_dir))
    [stored_sketches] = publish(spark, store_dir, (NONCOMPLIANCE_SKETCHES, sketches_df))
    return sketches.roll_up_sketches(stored_sketches)
