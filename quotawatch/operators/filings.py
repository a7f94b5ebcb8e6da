"""Filing-level validation and audits, including superseded and invalid filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import month_number, start_of_month
from quotawatch.functions.quota import (
    classify_band,
    band_rank,
    compliance_status,
    is_below_green,
    is_compliant,
    saudi_ratio,
)
from quotawatch.operators.skew import (
    HotKeys,
    find_frequent_values,
    find_hot_keys,
    salted_join,
)
from quotawatch.operators.snapshots import (
    FILING_ORDER,
    HEADCOUNTS,
    SNAPSHOT_KEY,
    has_valid_counts,
    derive_saudi_pct,
    is_first_of_month,
    is_well_formed,
    latest_filings,
    with_register,
)
from quotawatch.sources.scratch import materialize


def join_register(
    df: DataFrame, companies: DataFrame, sectors: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the sector columns and ``register_fault``, which flags an unknown company or sector.

    One company may account for a third of the rows, so the join on companies is salted.
    """
    registered = companies.select(
        "company_id", "sector_id", F.lit(True).alias("registered")
    )
    register_fault = F.when(F.col("registered").isNull(), "unknown_company").when(
        F.col("green_threshold").isNull(), "unknown_sector"
    )
    return (
        salted_join(df, registered, "company_id", hot=hot)
        .join(sectors, "sector_id", "left")
        .withColumn("register_fault", register_fault)
        .drop("registered")
    )


def validate_filings(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return each distinct filing with all columns and its first rejection ``reason``, if any."""
    hot = find_hot_keys(headcounts, "company_id")
    enriched = join_register(headcounts.distinct(), companies, sectors, hot)
    return enriched.select(*headcounts.columns, _rejection_reason())


def rejected_filings(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    hot: HotKeys | None = None,
    filers: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``validate_filings`` that have a reason, deduplicating only those rows.

    Each company is looked up once; pass ``filers`` (one row per company) if already available.
    Failed lookups are materialized so that Spark can broadcast them when there are few, which
    avoids shuffling valid filings.
    """
    filers = headcounts.select("company_id").distinct() if filers is None else filers
    checked_filers = join_register(
        filers.select("company_id"), companies, sectors, hot={}
    )
    failed_lookups = materialize(
        checked_filers.select("company_id", "register_fault").dropna()
    )
    enriched = salted_join(headcounts, failed_lookups, "company_id", hot=hot)
    return (
        enriched.select(*headcounts.columns, _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def repartition_by_company(headcounts: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition the candidate filings for snapshots by ``company_id``.

    This single shuffle serves both the latest-filing deduplication and the register join. Filings
    of ``hot`` companies are reduced to the latest per month first.
    """
    filings = headcounts.select(*SNAPSHOT_KEY, *HEADCOUNTS, *FILING_ORDER)
    if hot:
        is_hot = F.xxhash64("company_id").isin(*hot)
        filings = filings.filter(~is_hot).unionByName(
            latest_filings(filings.filter(is_hot))
        )
    return filings.repartition("company_id")


def _rejection_reason() -> Column:
    has_missing_value = F.greatest(
        *[F.col(name).isNull() for name in SNAPSHOT_KEY + HEADCOUNTS]
    )
    return (
        F.when(has_missing_value, "missing_value")
        .when(~is_first_of_month(), "bad_month")
        .when(~has_valid_counts(), "bad_counts")
        .otherwise(F.col("register_fault"))
        .alias("reason")
    )


def classify_filings(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute the share, band, rank and status of each distinct filing; null if unclassifiable."""
    filings = headcounts.select("filing_id", *SNAPSHOT_KEY, *HEADCOUNTS).distinct()
    enriched = join_register(
        filings, companies, sectors, find_hot_keys(headcounts, "company_id")
    )
    return (
        derive_saudi_pct(enriched)
        .withColumn("band", F.when(has_valid_counts(), classify_band(saudi_ratio())))
        .select(
            "filing_id",
            *SNAPSHOT_KEY,
            "saudi_pct",
            "band",
            band_rank().alias("band_rank"),
            compliance_status().alias("compliance_status"),
        )
    )


def _count_filings_by_company(
    filings: DataFrame, companies: DataFrame, sectors: DataFrame, period: Column
) -> DataFrame:
    """Count deduplicated ``filings`` per company and period as ``filed``, ``valid`` and ``late``.

    Aggregating before the register join removes hot keys from that join.
    """
    is_late = month_number("filed_at") - month_number("snapshot_month") >= 2
    counts = filings.groupBy("company_id", period.alias("period")).agg(
        F.count("*").alias("filed"),
        F.count_if(is_well_formed()).alias("valid"),
        F.count_if(is_well_formed() & is_late).alias("late"),
    )
    has_register_match = F.col("register_fault").isNull()
    return join_register(counts, companies, sectors, hot={}).withColumns(
        {
            name: F.when(has_register_match, F.col(name)).otherwise(0)
            for name in ("valid", "late")
        }
    )


def intake_by_day(
    filings: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Count deduplicated ``filings`` per filing day: total, valid, rejected, and valid but late.

    A filing is late if submitted two or more calendar months after its reporting month.
    """
    counts = _count_filings_by_company(
        filings, companies, sectors, F.col("filed_at").cast("date")
    )
    return counts.groupBy(F.col("period").alias("filing_day")).agg(
        F.sum("filed").alias("num_filings"),
        F.sum("valid").alias("num_valid"),
        F.sum(F.col("filed") - F.col("valid")).alias("num_rejected"),
        F.sum("late").alias("num_late"),
    )


def outcomes_by_month(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Count distinct filings per reporting month: total, rejected, and valid but superseded."""
    filings = headcounts.select(*SNAPSHOT_KEY, *HEADCOUNTS, *FILING_ORDER).distinct()
    counts = _count_filings_by_company(
        filings, companies, sectors, start_of_month(F.col("snapshot_month"))
    )
    return counts.groupBy(F.col("period").alias("load_month")).agg(
        F.sum("filed").alias("filings_read"),
        F.sum(F.col("filed") - F.col("valid")).alias("filings_rejected"),
        F.sum(F.greatest(F.col("valid") - 1, F.lit(0))).alias("filings_superseded"),
    )


def restatements(
    headcounts: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Pair each snapshot with its month's first valid filing, joined to company and sector.

    Adds ``band``, ``refiled``, ``original_saudi`` and ``original_band`` to the snapshot's counts.
    """
    filing = F.struct(*FILING_ORDER, *HEADCOUNTS)
    first_and_last = (
        headcounts.filter(is_well_formed())
        .groupBy(SNAPSHOT_KEY)
        .agg(F.min(filing).alias("first"), F.max(filing).alias("last"))
        .select(
            *SNAPSHOT_KEY,
            "last.total_headcount",
            "last.saudi_headcount",
            (F.col("first.filing_id") != F.col("last.filing_id")).alias("refiled"),
            F.col("first.saudi_headcount").alias("original_saudi"),
            F.try_divide("first.saudi_headcount", "first.total_headcount").alias(
                "original_ratio"
            ),
        )
    )
    return with_register(first_and_last, companies, sectors).withColumns(
        {
            "band": classify_band(saudi_ratio()),
            "original_band": classify_band(F.col("original_ratio")),
        }
    )


def restatement_audit(restated: DataFrame) -> DataFrame:
    """Summarize per month how ``restatements`` changed headcounts, bands and compliance."""
    bands_gained = band_rank("original_band") - band_rank("band")
    became_compliant = is_below_green("original_band") & is_compliant("band")
    return restated.groupBy("snapshot_month").agg(
        F.count("*").alias("num_snapshots"),
        F.count_if("refiled").alias("num_refiled"),
        F.count_if(bands_gained > 0).alias("num_band_raised"),
        F.count_if(bands_gained < 0).alias("num_band_lowered"),
        F.count_if(became_compliant).alias("num_became_compliant"),
        F.sum(F.col("saudi_headcount") - F.col("original_saudi")).alias(
            "net_saudi_change"
        ),
    )


def frequent_filers(headcounts: DataFrame, min_share: float) -> DataFrame:
    """Find companies with roughly ``min_share`` or more of all input rows, using a sketch."""
    frequent_values = find_frequent_values(headcounts, F.col("company_id"), min_share)
    return frequent_values.withColumnRenamed("value", "company_id")
