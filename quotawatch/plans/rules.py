"""Jobs that evaluate threshold revisions and company sector changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.models import revision_effects
from quotawatch.operators import rebanding
from quotawatch.plans.common import publish, read_snapshots
from quotawatch.sources.inputs import read_input
from quotawatch.sources.tables import RESTATED_SNAPSHOTS


def reband_under_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store all snapshots restated under revised thresholds; return those whose band changed."""
    revisions = read_input(spark, data_dir, "threshold_revisions")
    restated = rebanding.restate_under_revisions(
        read_snapshots(spark, data_dir), revisions
    )
    [stored] = publish(spark, store_dir, (RESTATED_SNAPSHOTS, restated))
    return stored.filter(F.col("old_band") != F.col("new_band")).select(
        "company_id", "snapshot_month", "revision_id", "old_band", "new_band"
    )


def reband_by_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute bands for companies that changed sector, using their sector as of month end."""
    return rebanding.reband_by_sector_history(
        read_snapshots(spark, data_dir),
        read_input(spark, data_dir, "company_updates"),
        read_input(spark, data_dir, "sectors"),
    )


def estimate_revision_effects(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Estimate each revision's effect on Saudi share, relative to similar unaffected companies."""
    revisions = read_input(spark, data_dir, "threshold_revisions")
    return revision_effects.estimate_effects(
        read_snapshots(spark, data_dir), revisions, months
    )
