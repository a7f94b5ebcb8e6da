"""The sixteen standard reports: workforce, bands, compliance gaps, sectors and trends.

Company percentages use the stored four-decimal share; group percentages use summed headcounts.
Sorts end with a unique tiebreaker, so they are deterministic and Spark can split tied rows
across partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import staff_totals, weighted_percent
from quotawatch.functions.arithmetic import (
    to_basis_points,
    percent,
    percentage_point_change,
    rounded_ratio,
    to_display_percent,
)
from quotawatch.functions.quota import (
    GREEN,
    YELLOW,
    band_rank,
    compliance_status,
    is_below_green,
    is_compliant,
    required_saudi_headcount,
    saudi_shortfall,
)
from quotawatch.operators.ordering import in_order
from quotawatch.operators.snapshots import (
    HEADCOUNTS,
    company_month_window,
    compare_months,
    filter_months,
)

_EMPLOYER_COLUMNS = ["company_id", "company_name", "city", "sector_name"]


def _display_percent(column: str = "saudi_pct") -> Column:
    return to_display_percent(F.col(column))


def headcount_snapshot(snapshots: DataFrame, month: date) -> DataFrame:
    """Return total, Saudi and expatriate headcount per company, largest first."""
    expat_headcount = F.col("total_headcount") - F.col("saudi_headcount")
    return (
        filter_months(snapshots, month)
        .select(
            *_EMPLOYER_COLUMNS,
            *HEADCOUNTS,
            expat_headcount.alias("expat_headcount"),
            _display_percent().alias("saudi_pct"),
        )
        .orderBy(F.desc("total_headcount"), "company_id")
    )


def workforce_by_city(snapshots: DataFrame, month: date) -> DataFrame:
    """Return company count, headcount and weighted Saudi share per city, without normalizing names."""
    return (
        filter_months(snapshots, month)
        .groupBy("city")
        .agg(F.count("*").alias("num_companies"), *staff_totals())
        .withColumn("overall_saudi_pct", weighted_percent(1))
        .orderBy(F.desc("total_workers"), "city")
    )


def largest_employers(snapshots: DataFrame, month: date, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` companies by headcount, breaking ties by lowest id."""
    return (
        filter_months(snapshots, month)
        .select(
            "company_id", "company_name", "size_cat", "sector_name", "total_headcount"
        )
        .orderBy(F.desc("total_headcount"), "company_id")
        .limit(limit)
    )


def company_bands(snapshots: DataFrame, month: date) -> DataFrame:
    """Return each company's Saudi share and band, best band first."""
    return (
        filter_months(snapshots, month)
        .select(*_EMPLOYER_COLUMNS, _display_percent().alias("saudi_pct"), "band")
        .orderBy(band_rank(), "company_id")
    )


def _count_companies_by(
    snapshots: DataFrame, group_col: Column, percent_col: str
) -> DataFrame:
    """Count companies by a low-cardinality column, with each group's percentage of the total."""
    counts = snapshots.groupBy(group_col).agg(F.count("*").alias("num_companies"))
    counts_with_total = counts.withColumn(
        "all", F.sum("num_companies").over(Window.partitionBy())
    )
    share = percent(F.col("num_companies"), F.col("all"), 1)
    return counts_with_total.withColumn(percent_col, share).drop("all")


def band_distribution(snapshots: DataFrame, month: date) -> DataFrame:
    """Return the count and percentage of companies per band. Empty bands are omitted."""
    counts = _count_companies_by(
        filter_months(snapshots, month), F.col("band"), "pct_of_total"
    )
    return counts.orderBy(band_rank())


def sector_benchmark(snapshots: DataFrame, month: date) -> DataFrame:
    """Return the unweighted mean, minimum and maximum company Saudi share per sector name."""
    mean_tenths = rounded_ratio(
        F.sum(to_basis_points(F.col("saudi_pct"))), F.count("*") * 10
    )
    return (
        filter_months(snapshots, month)
        .groupBy("sector_name")
        .agg(
            F.count("*").alias("num_companies"),
            (mean_tenths / 10).alias("avg_saudi_pct"),
            to_display_percent(F.min("saudi_pct")).alias("min_saudi_pct"),
            to_display_percent(F.max("saudi_pct")).alias("max_saudi_pct"),
        )
        .orderBy(F.desc("avg_saudi_pct"), "sector_name")
    )


def hire_gap(snapshots: DataFrame, month: date) -> DataFrame:
    """Return the Saudi hires each Yellow or Red company needs to reach Green, largest gap first.

    Total headcount is held fixed, so each hire replaces an expatriate. See ``routes_to_green``
    for other scenarios.
    """
    return (
        filter_months(snapshots, month)
        .filter(is_below_green())
        .select(
            *_EMPLOYER_COLUMNS,
            *HEADCOUNTS,
            _display_percent().alias("current_saudi_pct"),
            _display_percent("green_threshold").alias("green_threshold_pct"),
            "band",
            required_saudi_headcount().alias("saudi_needed_for_green"),
            saudi_shortfall().alias("hire_gap"),
        )
        .orderBy(F.desc("hire_gap"), "company_id")
    )


def downgrade_risk(
    snapshots: DataFrame,
    month: date,
    previous_month: date,
    green_margin: float = 0.02,
    yellow_margin: float = 0.01,
) -> DataFrame:
    """Return companies whose share fell since ``previous_month`` with a risk flag, largest drop first.

    Both margins are measured from the *Yellow* threshold, in binary floating point, so a Green
    company is flagged only when the Green and Yellow thresholds are close. ``downgrade_watchlist``
    measures from the threshold of each company's own band.
    """
    band = F.col("band")
    share = F.col("saudi_pct")
    previous_share = F.col("before.saudi_pct")
    margin_above_yellow = share - F.col("yellow_threshold")
    risk_flag = (
        F.when(
            (band == GREEN) & (margin_above_yellow < green_margin),
            "At risk: near Yellow",
        )
        .when(
            (band == YELLOW) & (margin_above_yellow < yellow_margin),
            "At risk: near Red",
        )
        .otherwise("Stable")
    )
    return (
        compare_months(snapshots, previous_month, month)
        .filter(share < previous_share)
        .select(
            "company_id",
            "company_name",
            "city",
            to_display_percent(previous_share).alias("prev_saudi_pct"),
            to_display_percent(share).alias("cur_saudi_pct"),
            percentage_point_change(previous_share, share).alias("mom_change_pp"),
            band.alias("cur_band"),
            risk_flag.alias("risk_flag"),
        )
        .orderBy("mom_change_pp", "company_id")
    )


def compliance_summary(snapshots: DataFrame, month: date) -> DataFrame:
    """Return the count and percentage of compliant and non-compliant companies."""
    status = compliance_status().alias("compliance_status")
    return _count_companies_by(filter_months(snapshots, month), status, "pct")


def workforce_by_sector(snapshots: DataFrame, month: date) -> DataFrame:
    """Return total, Saudi and expatriate headcount and weighted Saudi share per sector name."""
    return (
        filter_months(snapshots, month)
        .groupBy("sector_name")
        .agg(*staff_totals())
        .withColumn("expat_workers", F.col("total_workers") - F.col("saudi_workers"))
        .withColumn("sector_saudi_pct", weighted_percent(1))
        .orderBy(F.desc("sector_saudi_pct"), "sector_name")
    )


def sector_noncompliance(snapshots: DataFrame) -> DataFrame:
    """Count Yellow or Red company-months and the distinct companies affected per sector name."""
    return (
        snapshots.filter(is_below_green())
        .groupBy("sector_name")
        .agg(
            F.count("*").alias("non_compliant_appearances"),
            F.count_distinct("company_id").alias("distinct_companies"),
        )
        .orderBy(F.desc("non_compliant_appearances"), "sector_name")
    )


def sector_compliance_rate(snapshots: DataFrame) -> DataFrame:
    """Return the percentage of company-months at Green or better per sector name."""
    rate = percent(F.col("compliant_months"), F.col("total_observations"), 1)
    return (
        snapshots.groupBy("sector_name")
        .agg(
            F.count("*").alias("total_observations"),
            F.count_if(is_compliant()).alias("compliant_months"),
        )
        .withColumn("compliance_rate_pct", rate)
        .orderBy(F.desc("compliance_rate_pct"), "sector_name")
    )


def monthly_trend(snapshots: DataFrame) -> DataFrame:
    """Return overall headcount and weighted Saudi share per month."""
    return (
        snapshots.groupBy("snapshot_month")
        .agg(*staff_totals())
        .withColumn("monthly_saudi_pct", weighted_percent(2))
        .orderBy("snapshot_month")
    )


def company_mom_change(snapshots: DataFrame) -> DataFrame:
    """Return the change in share since each company's previous snapshot, even across missing months."""
    previous_share = F.lag("saudi_pct").over(company_month_window())
    return (
        snapshots.withColumn(
            "mom_change_pp", percentage_point_change(previous_share, F.col("saudi_pct"))
        )
        .select(
            "company_id",
            "company_name",
            "snapshot_month",
            _display_percent().alias("saudi_pct"),
            "mom_change_pp",
            "band",
        )
        .transform(in_order, "company_name", "snapshot_month", "company_id")
    )


def band_movement(
    snapshots: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Label each company's band as improved, declined or unchanged, ignoring intermediate months."""
    bands_gained = band_rank("before.band") - band_rank("band")
    movement = (
        F.when(bands_gained > 0, "Improved")
        .when(bands_gained < 0, "Declined")
        .otherwise("Unchanged")
    )
    return (
        compare_months(snapshots, start_month, end_month)
        .select(
            *_EMPLOYER_COLUMNS,
            F.col("before.band").alias("start_band"),
            F.col("band").alias("end_band"),
            _display_percent("before.saudi_pct").alias("start_saudi_pct"),
            _display_percent().alias("end_saudi_pct"),
            movement.alias("band_movement"),
        )
        .orderBy("band_movement", "company_name", "company_id")
    )


def best_worst_month(snapshots: DataFrame) -> DataFrame:
    """Return each company's highest and lowest share and the earliest month in which each occurred."""
    share = F.col("saudi_pct")
    month = F.col("snapshot_month")

    def first_month_by(rank: Column) -> Column:
        # Pack rank and date into one numeric sort key so Spark can still use hash aggregation.
        return F.min_by(month, rank * 2**32 + F.unix_date(month))

    return (
        snapshots.groupBy("company_id", "company_name")
        .agg(
            first_month_by(-to_basis_points(share)).alias("best_month"),
            to_display_percent(F.max(share)).alias("best_pct"),
            first_month_by(to_basis_points(share)).alias("worst_month"),
            to_display_percent(F.min(share)).alias("worst_pct"),
        )
        .orderBy("company_name", "company_id")
    )
