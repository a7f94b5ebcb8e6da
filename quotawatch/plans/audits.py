"""Audit jobs: size label mismatches, outliers, restatements, high-volume filers and sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import REPORT_MONTH
from quotawatch.models import gaming
from quotawatch.operators import audits, filings
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.inputs import read_core, read_input


def size_label_audit(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Find companies whose declared size category does not match their reported headcount."""
    return audits.size_label_audit(read_snapshots(spark, data_dir), month)


def headcount_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find total headcounts far enough from the company's median to suggest data entry errors."""
    return audits.headcount_outliers(read_snapshots(spark, data_dir), factor)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month how often restatements changed a company's counts, band or compliance."""
    return filings.restatement_audit(filings.restatements(*read_core(spark, data_dir)))


def approx_frequent_filers(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find the heavy hitters among filing companies, with their approximate row counts."""
    return filings.frequent_filers(read_input(spark, data_dir, "headcounts"), min_share)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    one_in: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible random sample of companies, stratified by sector and band."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    return audits.audit_sample(snapshots, month, one_in, seed)


def score_quota_gaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by how strongly their filings suggest counts manipulated to meet the quota."""
    return gaming.score_quota_gaming(filings.restatements(*read_core(spark, data_dir)))
