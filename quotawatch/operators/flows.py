"""Month-over-month headcount changes that drive changes in Saudi share.

Only companies with snapshots in both months are included, so a missed filing is not mistaken for
layoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.quota import classify_band, band_rank
from quotawatch.operators.snapshots import SNAPSHOT_KEY
from quotawatch.operators.timelines import adjacent_month_value


def _with_monthly_changes(snapshots: DataFrame) -> DataFrame:
    """Add ``now`` and ``before`` headcount structs and the Saudi and expatriate deltas."""
    saudi = F.col("saudi_headcount")
    total = F.col("total_headcount")
    headcount_struct = F.struct(
        saudi.alias("saudi"), (total - saudi).alias("expat"), "band"
    )
    changes = {
        f"{group}_change": F.col("now")[group] - F.col("before")[group]
        for group in ("saudi", "expat")
    }
    return (
        snapshots.withColumn("now", headcount_struct)
        .withColumn("before", adjacent_month_value("now", -1))
        .filter(F.col("before").isNotNull())
        .withColumns(changes)
    )


def job_flows(snapshots: DataFrame) -> DataFrame:
    """Sum the gross posts added and cut per sector and month, which a net change would hide.

    ``posts_localised`` counts Saudi posts that a company added while cutting expatriate ones,
    which is the substitution the quota is meant to encourage.
    """
    saudi_change = F.col("saudi_change")
    expat_change = F.col("expat_change")
    flows = {
        "saudi_posts_added": saudi_change,
        "saudi_posts_cut": -saudi_change,
        "expat_posts_added": expat_change,
        "expat_posts_cut": -expat_change,
        "posts_localised": F.least(saudi_change, -expat_change),
    }
    return (
        _with_monthly_changes(snapshots)
        .groupBy("sector_id", "snapshot_month")
        .agg(
            F.count("*").alias("num_companies"),
            *[
                F.sum(F.greatest(flow, F.lit(0))).alias(name)
                for name, flow in flows.items()
            ],
        )
    )


def band_change_causes(snapshots: DataFrame) -> DataFrame:
    """Attribute each band change to the change in Saudi or expatriate headcount.

    ``cause`` is ``saudi`` or ``expat`` if only that change would have moved the band in the same
    direction on its own, ``either`` if each would have, and ``both`` if both were required.
    """
    previous_rank = band_rank("before.band")
    bands_gained = previous_rank - band_rank("band")

    def would_move_band(saudi_col: str, expat_col: str) -> Column:
        ratio = F.try_divide(
            saudi_col, F.col(saudi_col).cast("double") + F.col(expat_col)
        )
        return (previous_rank - band_rank(classify_band(ratio))) * bands_gained > 0

    by_saudi = F.col("by_saudi")
    by_expat = F.col("by_expat")
    cause = (
        F.when(by_saudi & by_expat, "either")
        .when(by_saudi, "saudi")
        .when(by_expat, "expat")
    )
    return (
        _with_monthly_changes(snapshots)
        .filter(F.col("band") != F.col("before.band"))
        .withColumn("by_saudi", would_move_band("now.saudi", "before.expat"))
        .withColumn("by_expat", would_move_band("before.saudi", "now.expat"))
        .select(
            *SNAPSHOT_KEY,
            F.col("before.band").alias("prev_band"),
            "band",
            "saudi_change",
            "expat_change",
            cause.otherwise("both").alias("cause"),
        )
    )
