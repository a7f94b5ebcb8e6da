"""Streaming job entry points. Each processes the available input files and returns the result.

When called again with the same ``store_dir``, a job resumes from its checkpoint and reads only new
files. To run a job continuously, pass it to ``runner.start``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import REPORT_MONTH
from quotawatch.sources.inputs import read_register
from quotawatch.sources.store import Store
from quotawatch.streaming.boards import HireGapBoard, OverdueFilers
from quotawatch.streaming.monitors import FilingIntake, RefilingBursts
from quotawatch.streaming.runner import process_available_files
from quotawatch.streaming.snapshots import (
    DowngradeAlerts,
    MonthlyTrend,
    SnapshotUpsert,
    UploadBands,
)

BATCHES = 3


def stream_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert incoming filings and corrections into the snapshots table."""
    job = SnapshotUpsert(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain monthly headcount totals, Saudi percentage and compliant company counts."""
    job = MonthlyTrend(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_downgrade_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Raise an alert on a band downgrade, and withdraw it if a correction reverses it."""
    job = DowngradeAlerts(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_upload_bands(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Parse uploaded text lines into banded snapshots as they arrive."""
    job = UploadBands(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_hire_gap_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain a list of the companies currently below Green and the Saudi hires each needs."""
    job = HireGapBoard(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_overdue_filers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Maintain a list of the companies that have no valid filing for ``month`` yet."""
    job = OverdueFilers(Store(spark, store_dir), *read_register(spark, data_dir), month)
    return process_available_files(job, data_dir, batches)


def stream_filing_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily counts of total, valid, rejected and late filings."""
    job = FilingIntake(Store(spark, store_dir), *read_register(spark, data_dir))
    return process_available_files(job, data_dir, batches)


def stream_refiling_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Detect bursts of repeated filings by a company, at most ``gap_minutes`` apart."""
    job = RefilingBursts(Store(spark, store_dir), timedelta(minutes=gap_minutes))
    return process_available_files(job, data_dir, batches)
