"""Approximate distinct counts and quantiles using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.quota import exact_percent, is_below_green

PERCENTILES = (10, 25, 50, 75, 90)

# 2^14 HyperLogLog buckets: 16 KB per sketch, and a standard error of 0.8%.
_LOG2_BUCKETS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def noncompliance_sketches(snapshots: DataFrame) -> DataFrame:
    """Count company-months below Green per sector and quarter, with an HLL sketch of company ids."""
    return (
        snapshots.filter(is_below_green())
        .groupBy(
            "sector_id", F.trunc("snapshot_month", "quarter").alias("quarter_start")
        )
        .agg(
            F.count("*").alias("appearances"),
            F.hll_sketch_agg("company_id", _LOG2_BUCKETS).alias("companies"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies over a sector and quarter cube; rolled-up dimensions are null.

    Distinct counts are not additive, but merging sketches avoids rescanning the snapshots.
    """
    return sketches.cube("sector_id", "quarter_start").agg(
        F.sum("appearances").alias("appearances"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("approx_companies"),
    )


def share_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate percentiles of company Saudi percentage per sector and month, without a full sort."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        snapshots.groupBy("sector_id", "snapshot_month")
        .agg(
            F.count("*").alias("num_companies"),
            F.percentile_approx(exact_percent(), fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {f"p{p}_pct": F.col("quantiles")[i] for i, p in enumerate(PERCENTILES)}
        )
        .drop("quantiles")
    )
