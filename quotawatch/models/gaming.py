"""Detect signs that a company manipulates its headcounts to meet the quota.

A high score is a reason to inspect, not proof: a legitimate employer can also stay near the floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.quota import (
    compliance_floor,
    is_below_green,
    is_compliant,
    required_saudi_headcount,
)
from quotawatch.operators.ordering import with_running_totals
from quotawatch.sources.scratch import materialize

# A compliant company is near the floor if its surplus of Saudi staff is less than this.
NEAR_FLOOR_STAFF_MARGIN = 2

# Assumed range over which the share of a legitimate company near the floor varies.
BASELINE_RANGE = 0.10


def score_quota_gaming(restatements: DataFrame) -> DataFrame:
    """Score and rank every company that has a snapshot, from ``filings.restatements``.

    Two signals are counted, and each is compared with its expected count for that company:

    * ``months_hugging``: months at, or one person above, the minimum compliant Saudi headcount.
      This is very likely by chance for a company of ten, but rare for a company of a thousand.
    * ``rescues``: months originally filed below Green and then restated as compliant, compared with
      the overall rate among months originally filed below Green. The first occurrence is not
      scored, to allow for a one-off filing error.

    Each excess is scored as a binomial log-likelihood ratio, and ``gaming_score`` is their sum.
    """
    required = required_saudi_headcount(compliance_floor())
    surplus = F.col("saudi_headcount") - required
    near_floor_prob = F.least(
        NEAR_FLOOR_STAFF_MARGIN / (BASELINE_RANGE * F.col("total_headcount")), F.lit(1)
    )
    was_below_green = is_below_green("original_band")
    company_stats = materialize(
        restatements.groupBy("company_id").agg(
            F.count("*").alias("months_filed"),
            F.count_if(
                (required > 0) & surplus.between(0, NEAR_FLOOR_STAFF_MARGIN - 1)
            ).alias("months_hugging"),
            F.avg(near_floor_prob).alias("chance_of_hugging"),
            F.count_if(was_below_green).alias("months_first_below"),
            F.count_if(was_below_green & is_compliant()).alias("rescues"),
        )
    )
    correction_rate = company_stats.agg(
        F.try_divide(F.sum("rescues"), F.sum("months_first_below"))
    ).scalar()
    near_floor_score = _excess_rate_score(
        F.col("months_hugging"), F.col("months_filed"), F.col("chance_of_hugging")
    )
    correction_score = _excess_rate_score(
        F.col("rescues") - 1, F.col("months_first_below"), correction_rate
    )
    scored = company_stats.select(
        "company_id",
        "months_filed",
        "months_hugging",
        "rescues",
        near_floor_score.alias("hugging_score"),
        correction_score.alias("rescue_score"),
    ).withColumn(
        "gaming_score", F.round(F.col("hugging_score") + F.col("rescue_score"), 4)
    )
    ranked = with_running_totals(
        scored,
        {"inspection_rank": F.lit(1)},
        order=[F.desc("gaming_score"), "company_id"],
    )
    return ranked.select(*scored.columns, "inspection_rank")


def _excess_rate_score(successes: Column, trials: Column, base_rate: Column) -> Column:
    """Return the binomial log-likelihood ratio if the rate exceeds ``base_rate``, otherwise 0."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))

    llr = llr_term(successes, trials * base_rate) + llr_term(
        trials - successes, trials * (1 - base_rate)
    )
    return F.round(F.when(successes > trials * base_rate, llr).otherwise(0.0), 4)
