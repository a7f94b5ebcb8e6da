"""Nested documents for export to downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.quota import classify_band
from quotawatch.operators.snapshots import HEADCOUNTS, latest_filings


def company_documents(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Build one document per registered company with all its snapshots, oldest first.

    A history has at most one entry per month. Histories are aggregated before the register join,
    so the register is joined only once and companies without snapshots still get a document.
    """
    sorted_months = F.sort_array(
        F.collect_list(F.struct("snapshot_month", *HEADCOUNTS))
    )
    histories = (
        latest_filings(headcounts)
        .groupBy("company_id")
        .agg(sorted_months.alias("months"))
    )
    history_with_bands = F.transform(
        "months",
        lambda m: m.withField(
            "band", classify_band(m["saudi_headcount"] / m["total_headcount"])
        ),
    )
    has_snapshots = F.col("months").isNotNull() & F.col("green_threshold").isNotNull()
    return (
        companies.join(histories, "company_id", "left")
        .join(sectors, "sector_id", "left")
        .withColumn(
            "history", F.when(has_snapshots, history_with_bands).otherwise(F.array())
        )
        .withColumn("latest_band", F.try_element_at("history", F.lit(-1))["band"])
        .select(
            "company_id",
            "company_name",
            "city",
            "sector_name",
            "latest_band",
            "history",
        )
    )
