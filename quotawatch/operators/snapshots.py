"""Build snapshots from raw filings: one banded row per company and month.

A filing is valid if its company and that company's sector are known, its month is the first day of
a month, and its headcounts are valid. A snapshot is the latest valid filing per company and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotawatch.functions.months import month_literal, month_number
from quotawatch.functions.quota import (
    PLATINUM_FLOOR,
    classify_band,
    saudi_ratio,
    saudi_share,
)
from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.ordering import with_running_totals

SNAPSHOT_KEY = ["company_id", "snapshot_month"]
FILING_ORDER = ["filed_at", "filing_id"]
HEADCOUNTS = ["total_headcount", "saudi_headcount"]


def has_valid_counts() -> Column:
    """Check that total headcount is positive and Saudi headcount is between zero and the total."""
    total = F.col("total_headcount")
    return (total > 0) & F.col("saudi_headcount").between(0, total)


def is_first_of_month() -> Column:
    return F.dayofmonth("snapshot_month") == 1


def is_well_formed() -> Column:
    """Check the filing validation rules that need no join. A null result counts as a failure."""
    return F.col("company_id").isNotNull() & is_first_of_month() & has_valid_counts()


def latest_filings(headcounts: DataFrame, month: date | None = None) -> DataFrame:
    """Return the latest well-formed filing per company and month, optionally only for ``month``.

    A single month is shuffled by company alone, so the register join can reuse the partitioning.
    """
    filings = headcounts.filter(is_well_formed()).select(
        *SNAPSHOT_KEY, *HEADCOUNTS, *FILING_ORDER
    )
    if month is None:
        return get_latest_per_key(filings, SNAPSHOT_KEY, FILING_ORDER)
    return get_latest_per_key(
        filter_months(filings, month), ["company_id"], FILING_ORDER
    )


def with_register(df: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Join company and sector attributes, dropping rows for which either is unknown.

    No broadcast hints are used: Spark auto-broadcasts each table if its files are small enough.
    """
    return df.join(companies, "company_id").join(sectors, "sector_id")


def derive_saudi_pct(headcounts: DataFrame) -> DataFrame:
    """Add ``saudi_pct``, the Saudi fraction to four decimal places; null for invalid headcounts."""
    return headcounts.withColumn("saudi_pct", F.when(has_valid_counts(), saudi_share()))


def classify_bands(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    platinum: float = PLATINUM_FLOOR,
) -> DataFrame:
    """Join company and sector attributes and derive ``band`` from the sector's thresholds."""
    enriched_df = with_register(headcounts, companies, sectors)
    return enriched_df.withColumn(
        "band", classify_band(saudi_ratio(), platinum=platinum)
    )


def build_banded_snapshots(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    platinum: float = PLATINUM_FLOOR,
    month: date | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build snapshots with share, band, company and sector, optionally only for ``month``.

    Whether a company is known does not depend on the filing, so filings are deduplicated before
    the register join. That leaves at most one row per company and month, which avoids skew in
    downstream joins and windows by company. ``tasks`` sets their minimum parallelism.
    """
    latest_df = latest_filings(headcounts, month)
    if tasks:
        latest_df = latest_df.repartition(tasks, "company_id")
    return derive_saudi_pct(classify_bands(latest_df, companies, sectors, platinum))


def snapshot_keys(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the company and month of every snapshot, without the cost of finding the latest filing."""
    filing_keys = headcounts.filter(is_well_formed()).select(SNAPSHOT_KEY).distinct()
    return with_register(filing_keys, companies, sectors).select(SNAPSHOT_KEY)


def assign_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Add a consecutive ``snapshot_id`` from 1 to N, ordered by company and then month.

    Only the per-company counts are sorted globally. ``snapshots`` is evaluated twice.
    """
    counts = snapshots.groupBy("company_id").agg(F.count("*").alias("months"))
    offsets = with_running_totals(
        counts, {"last_id": F.col("months")}, order=["company_id"]
    ).select("company_id", (F.col("last_id") - F.col("months")).alias("ids_before"))
    snapshot_id = F.col("ids_before") + F.row_number().over(company_month_window())
    other_cols = [name for name in snapshots.columns if name != "snapshot_id"]
    return snapshots.join(offsets, "company_id").select(
        snapshot_id.alias("snapshot_id"), *other_cols
    )


def filter_months(snapshots: DataFrame, *months: date) -> DataFrame:
    """Filter to the given months. The predicate is pushed down to the filings scan."""
    return snapshots.filter(F.col("snapshot_month").isin(*map(month_literal, months)))


def up_to_month(snapshots: DataFrame, month: date) -> DataFrame:
    """Filter to rows up to and including ``month``."""
    return snapshots.filter(F.col("snapshot_month") <= month_literal(month))


def company_month_window(month_number_col: str | None = None) -> WindowSpec:
    """Return a window partitioned by company and ordered by month; range frames count calendar months.

    ``month_number_col`` names a column that holds a precomputed ``month_number``.
    """
    return Window.partitionBy("company_id").orderBy(month_number_col or month_number())


def compare_months(
    snapshots: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Return ``end_month`` snapshots with the ``start_month`` share and band in a ``before`` struct.

    Companies missing either month are excluded. Both months are read in a single scan.
    """
    month = F.col("snapshot_month")
    start_values = F.when(
        month == month_literal(start_month), F.struct("saudi_pct", "band")
    )
    before = F.first(start_values, ignorenulls=True).over(
        Window.partitionBy("company_id")
    )
    both_months_df = filter_months(snapshots, start_month, end_month).withColumn(
        "before", before
    )
    return filter_months(both_months_df, end_month).filter(F.col("before").isNotNull())


def find_snapshot_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming snapshots that are new or come from a later filing than the stored one.

    Each row has the ``snapshot_id`` of the snapshot it replaces, with that snapshot's headcounts
    and band in ``old``. Both are null for inserts.
    """
    recency = F.struct(FILING_ORDER)
    old_values = F.struct(*HEADCOUNTS, "band").alias("old")
    existing_df = stored.select(
        *SNAPSHOT_KEY, "snapshot_id", recency.alias("old_recency"), old_values
    )
    return (
        incoming.drop("snapshot_id")
        .join(existing_df, SNAPSHOT_KEY, "left")
        .filter(F.col("old").isNull() | (recency > F.col("old_recency")))
        .drop("old_recency")
    )


def find_count_changes(upserts: DataFrame) -> DataFrame:
    """Return old and new values for ``find_snapshot_upserts`` rows that are new or change headcounts."""
    columns_by_label = {
        "total": "total_headcount",
        "saudi": "saudi_headcount",
        "band": "band",
    }
    changes = upserts.select(
        *SNAPSHOT_KEY,
        F.when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
        *[
            F.col("old")[column].alias(f"old_{label}")
            for label, column in columns_by_label.items()
        ],
        *[
            F.col(column).alias(f"new_{label}")
            for label, column in columns_by_label.items()
        ],
    )
    counts_unchanged = F.equal_null("old_total", "new_total") & F.equal_null(
        "old_saudi", "new_saudi"
    )
    return changes.filter(~counts_unchanged)
