"""Audit checks and sampling that select snapshots for review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import scaled_ceil
from quotawatch.functions.months import month_literal
from quotawatch.functions.quota import measured_size
from quotawatch.operators.ordering import with_running_totals
from quotawatch.operators.snapshots import SNAPSHOT_KEY, filter_months


def size_label_audit(snapshots: DataFrame, month: date) -> DataFrame:
    """Return companies whose size label does not match their headcount in ``month``.

    ``months_at_size`` counts all the company's months at the measured size, which distinguishes
    a stale label from a one-month anomaly.
    """
    month_total = F.when(
        F.col("snapshot_month") == month_literal(month), F.col("total_headcount")
    )
    return (
        snapshots.withColumn("measured_size", measured_size())
        .filter(~F.equal_null("size_cat", "measured_size"))
        .groupBy("company_id", "size_cat", "measured_size")
        .agg(
            F.max(month_total).alias("total_headcount"),
            F.count("*").alias("months_at_size"),
        )
        .dropna(subset="total_headcount")
    )


def headcount_outliers(
    snapshots: DataFrame, factor: float, min_months: int = 3
) -> DataFrame:
    """Return snapshots whose total is at least ``factor`` times above or below the company median."""
    if factor <= 1:
        raise ValueError("the factor must be above 1")
    total = F.col("total_headcount")
    median = F.col("median_total")
    num_months = F.col("months")
    rank_window = Window.partitionBy("company_id").orderBy(total)
    company_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = F.abs(F.col("position") - (num_months + 1) / 2) < 1
    direction = F.when(total >= median * factor, "high").when(
        total.cast("double") * factor <= median, "low"
    )
    return (
        snapshots.withColumns(
            {
                "position": F.row_number().over(rank_window),
                "months": F.count("*").over(company_window),
            }
        )
        .filter(num_months >= min_months)
        .withColumn(
            "median_total", F.avg(F.when(is_median_row, total)).over(company_window)
        )
        .select(*SNAPSHOT_KEY, total, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def audit_sample(
    snapshots: DataFrame, month: date, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` companies, rounded up, stratified by sector and band.

    Companies are ordered by a hash of their id and the seed, so the same seed gives the same
    sample regardless of partitioning. ``weight`` scales the sample back up to the stratum size.
    """
    stratum_columns = ["sector_id", "band"]
    ranked = with_running_totals(
        filter_months(snapshots, month).select(*stratum_columns, "company_id"),
        {"draw_no": F.lit(1)},
        order=[F.xxhash64(F.lit(seed), "company_id"), "company_id"],
        within=stratum_columns,
    )
    stratum_size = F.col("draw_no_final")
    sample_size = scaled_ceil(stratum_size, 1, one_in)
    return ranked.filter(F.col("draw_no") <= sample_size).select(
        *stratum_columns,
        "draw_no",
        "company_id",
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight"),
    )
