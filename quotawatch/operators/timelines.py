"""Time-series operators over each company's monthly snapshots.

These operators window or group by company. A company has at most one snapshot per month, so the
size of each window or group is bounded by the number of months.
"""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import has_variation
from quotawatch.functions.months import month_literal, month_number
from quotawatch.functions.quota import (
    BANDS,
    RED,
    band_from_rank,
    classify_band,
    band_rank,
    exact_percent,
    is_below_green,
)
from quotawatch.operators.snapshots import (
    HEADCOUNTS,
    SNAPSHOT_KEY,
    company_month_window,
    up_to_month,
)


def adjacent_month_value(value: Column | str, offset: int) -> Column:
    """Return the company's ``value`` in the next (1) or previous (-1) month, or null if missing."""
    window = company_month_window()
    is_adjacent = F.lead(month_number(), offset).over(window) == month_number() + offset
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def fill_missing_months(snapshots: DataFrame) -> DataFrame:
    """Return the months missing between a company's snapshots, forward-filling counts and band."""
    gap_months = (
        F.lead(month_number()).over(company_month_window()) - month_number() - 1
    )
    return (
        snapshots.withColumn("skipped", gap_months)
        .filter(F.col("skipped") > 0)
        .withColumn("months_stale", F.explode(F.sequence(F.lit(1), "skipped")))
        .select(
            "company_id",
            F.add_months("snapshot_month", "months_stale").alias("snapshot_month"),
            F.col("snapshot_month").alias("source_month"),
            "months_stale",
            *HEADCOUNTS,
            "band",
        )
    )


def rolling_band(snapshots: DataFrame, months: int) -> DataFrame:
    """Classify each snapshot by company headcounts summed over the trailing calendar ``months``."""
    trailing_window = company_month_window().rangeBetween(1 - months, Window.currentRow)
    rolling_totals = snapshots.withColumns(
        {
            "months_in_window": F.count("*").over(trailing_window),
            **{
                name: F.sum(F.col(name).cast("double")).over(trailing_window)
                for name in HEADCOUNTS
            },
        }
    )
    return rolling_totals.select(
        *SNAPSHOT_KEY,
        "band",
        "months_in_window",
        exact_percent().alias("rolling_saudi_pct"),
        classify_band(F.col("saudi_headcount") / F.col("total_headcount")).alias(
            "rolling_band"
        ),
    )


def company_year_scorecard(snapshots: DataFrame) -> DataFrame:
    """Summarize months per band, upgrades, downgrades and compliance by company and year."""
    rank = F.col("rank")
    year = F.col("report_year")
    window = company_month_window()
    previous_rank = F.when(F.lag(year).over(window) == year, F.lag(rank).over(window))
    standing = (
        F.when(~F.bool_or(is_below_green()), "Always compliant")
        .when(F.bool_and(is_below_green()), "Never compliant")
        .otherwise("Mixed")
    )
    return (
        snapshots.withColumns(
            {
                "rank": band_rank(),
                "report_year": F.year("snapshot_month").cast("bigint"),
            }
        )
        .withColumn("bands_gained", previous_rank - rank)
        .groupBy("company_id", "report_year")
        .agg(
            F.count("*").alias("months_filed"),
            *[
                F.count_if(rank == position).alias(
                    f"{band.lower().replace(' ', '_')}_months"
                )
                for position, band in enumerate(BANDS, start=1)
            ],
            band_from_rank(F.min_by(rank, "snapshot_month")).alias("first_band"),
            band_from_rank(F.max_by(rank, "snapshot_month")).alias("last_band"),
            F.count_if(F.col("bands_gained") > 0).alias("num_upgrades"),
            F.count_if(F.col("bands_gained") < 0).alias("num_downgrades"),
            standing.alias("standing"),
        )
    )


def company_trend_lines(
    snapshots: DataFrame, month: date, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each company's Saudi percentage and evaluate it at ``month``."""
    x = month_number() - month_number(month_literal(month))
    y = exact_percent()
    slope = F.when(
        has_variation(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    r_squared = F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y))
    return (
        snapshots.groupBy("company_id")
        .agg(
            F.count("*").alias("num_months"),
            slope.alias("slope_pp_per_month"),
            (F.avg(y) - slope * F.avg(x)).alias("fitted_pct"),
            F.when(has_variation(y), F.least(r_squared, F.lit(1.0))).alias("r_squared"),
        )
        .filter(F.col("num_months") >= min_months)
    )


def band_transition_matrix(snapshots: DataFrame) -> DataFrame:
    """Compute month-to-month band transition counts and probabilities per sector."""
    from_band_total = F.sum("num_moves").over(
        Window.partitionBy("sector_id", "from_band")
    )
    return (
        snapshots.withColumn("to_band", adjacent_month_value("band", 1))
        .filter(F.col("to_band").isNotNull())
        .groupBy("sector_id", F.col("band").alias("from_band"), "to_band")
        .agg(F.count("*").alias("num_moves"))
        .withColumn("probability", F.col("num_moves") / from_band_total)
    )


def band_outlook(snapshots: DataFrame, month: date, months_ahead: int) -> DataFrame:
    """Forecast company counts per sector and band from the transitions observed up to ``month``.

    Each sector is modelled as a Markov chain. A band with no observed transitions is treated as
    an absorbing state.
    """
    ranks = range(1, len(BANDS) + 1)
    rank = F.col("rank")
    next_rank = F.col("next_rank")
    transition_probs = [
        F.coalesce(
            F.avg((next_rank == target).cast("int")), (rank == target).cast("double")
        )
        for target in ranks
    ]
    band_stats = (
        up_to_month(snapshots, month)
        .withColumn("rank", band_rank())
        .withColumn("next_rank", adjacent_month_value(rank, 1))
        .groupBy("sector_id", "rank")
        .agg(
            F.count_if(F.col("snapshot_month") == month_literal(month)).alias(
                "present"
            ),
            F.array(transition_probs).alias("chances"),
        )
    )
    initial_counts = [
        F.sum(F.when(rank == r, F.col("present")).otherwise(0.0)) for r in ranks
    ]
    markov_chains = (
        band_stats.groupBy("sector_id")
        .agg(
            F.array(initial_counts).alias("start"),
            F.collect_list(F.struct("rank", "chances")).alias("bands"),
        )
        .filter(F.array_max("start") > 0)
        .withColumn("chances", F.map_from_entries("bands"))
    )

    def apply_transition(counts: Column, _: Column) -> Column:
        # A band with no transition probabilities was never observed, so it contributes zero.
        def sum_inflows(target: int) -> Column:
            flows = [
                F.zeroifnull(counts[r - 1] * F.col("chances")[r][target - 1])
                for r in ranks
            ]
            return reduce(operator.add, flows)

        return F.array([sum_inflows(target) for target in ranks])

    horizon = F.sequence(F.lit(1), F.lit(months_ahead).cast("bigint"))
    expected_counts = F.aggregate(
        F.sequence(F.lit(1), "months_ahead"), "start", apply_transition
    )
    return markov_chains.withColumn("months_ahead", F.explode(horizon)).select(
        "sector_id",
        "months_ahead",
        F.explode(F.map_from_arrays(F.lit(list(BANDS)), expected_counts)).alias(
            "band", "expected_companies"
        ),
    )


def noncompliance_spells(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive months that a company was below Green, with its sector.

    A spell ends at a compliant or missing month. ``backslid`` and ``recovered`` indicate whether
    the company has a compliant snapshot in the month immediately before and after, respectively.
    """
    month = F.col("snapshot_month")
    below_green = snapshots.withColumns(
        {
            "filed_before": adjacent_month_value(month, -1).isNotNull(),
            "filed_after": adjacent_month_value(month, 1).isNotNull(),
        }
    ).filter(is_below_green())
    # Gaps and islands: month number minus row number is constant within a consecutive run.
    run_id = month_number() - F.row_number().over(company_month_window())
    return (
        below_green.withColumn("run", run_id)
        .groupBy("company_id", "sector_id", "run")
        .agg(
            F.min(month).alias("start_month"),
            F.max(month).alias("end_month"),
            F.count("*").alias("num_months"),
            F.count_if(F.col("band") == RED).alias("red_months"),
            F.min_by("filed_before", month).alias("backslid"),
            F.max_by("filed_after", month).alias("recovered"),
        )
        .drop("run")
    )


def recovery_curve(spells: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of non-compliance spells per sector.

    A spell with no observed recovery is right-censored: it counts as at risk for its observed
    duration and never as a recovery.
    """
    duration_counts = spells.groupBy(
        "sector_id", F.col("num_months").alias("length")
    ).agg(F.count("*").alias("spells"), F.count_if("recovered").alias("recovered"))
    is_last_month = F.col("length") == F.col("num_months")
    conditional_survival = 1 - F.col("recoveries") / F.col("spells_at_risk")
    cumulative_window = Window.partitionBy("sector_id").orderBy("num_months")
    return (
        duration_counts.withColumn(
            "num_months", F.explode(F.sequence(F.lit(1), "length"))
        )
        .groupBy("sector_id", "num_months")
        .agg(
            F.sum("spells").alias("spells_at_risk"),
            F.sum(F.when(is_last_month, F.col("recovered")).otherwise(0)).alias(
                "recoveries"
            ),
        )
        .withColumn(
            "still_noncompliant",
            F.product(conditional_survival).over(cumulative_window),
        )
    )
