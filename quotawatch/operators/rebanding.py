"""Restate bands using the thresholds or sector in effect at the time of each snapshot.

Both use as-of joins. Changes are first converted to non-overlapping validity periods, so each
snapshot matches at most one and the joins cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.months import start_of_month
from quotawatch.functions.quota import THRESHOLDS, classify_band, saudi_ratio
from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.snapshots import HEADCOUNTS, SNAPSHOT_KEY


def _as_of_join(
    df: DataFrame,
    month: Column,
    changes: DataFrame,
    join_keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the change in effect in ``month`` for each row's ``join_keys`` as struct ``output_col``.

    A change applies from its ``effective_month``. Within a month, the last in ``order`` is used.
    """
    key_window = Window.partitionBy(*join_keys).orderBy("effective_month")
    periods = get_latest_per_key(
        changes, [*join_keys, "effective_month"], order
    ).select(
        F.struct("*").alias(output_col),
        F.lead("effective_month").over(key_window).alias("_until"),
    )
    change = F.col(output_col)
    valid_to = F.col("_until")
    join_conditions = [
        *[F.col(column) == change[column] for column in join_keys],
        change["effective_month"] <= month,
        valid_to.isNull() | (month < valid_to),
    ]
    return df.join(periods, join_conditions, "left").drop("_until")


def with_effective_revision(
    df: DataFrame, revisions: DataFrame, month: Column, output_col: str = "revision"
) -> DataFrame:
    """Add the threshold revision in effect for each row's ``sector_id`` and ``size_cat``, or null.

    A size-specific revision has no precedence over one for all sizes: the latest
    ``effective_month`` is used, with ties broken by the highest ``revision_id``.
    """
    precedence_cols = ["effective_month", "revision_id"]
    revisions = revisions.select(*precedence_cols, *THRESHOLDS, "sector_id", "size_cat")
    applies_to_all_sizes = F.col("size_cat").isNull()
    scopes = {
        "_general": (revisions.filter(applies_to_all_sizes), ["sector_id"]),
        "_sized": (revisions.filter(~applies_to_all_sizes), ["sector_id", "size_cat"]),
    }
    for scope, (changes, join_keys) in scopes.items():
        df = _as_of_join(df, month, changes, join_keys, ["revision_id"], scope)
    return df.withColumn(output_col, F.greatest(*scopes)).drop(*scopes)


def restate_under_revisions(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each snapshot with its band under the sector's original and revised thresholds."""
    revised_df = with_effective_revision(snapshots, revisions, F.col("snapshot_month"))
    return revised_df.select(
        *SNAPSHOT_KEY,
        *HEADCOUNTS,
        "saudi_pct",
        "revision.revision_id",
        F.col("band").alias("old_band"),
        F.coalesce(classify_band(saudi_ratio(), F.col("revision")), "band").alias(
            "new_band"
        ),
    )


def reband_by_sector_history(
    snapshots: DataFrame, updates: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return old and new bands for snapshots whose company had changed sector by month end.

    Only upserts that reference a known sector count as sector changes.
    """
    sector_changes = (
        updates.filter(
            (F.col("change_type") == "upsert") & F.col("company_id").isNotNull()
        )
        .join(sectors, "sector_id")
        .select("company_id", "changed_at", "update_id", "sector_id", *THRESHOLDS)
        .withColumn("effective_month", start_of_month(F.col("changed_at")))
    )
    order = ["changed_at", "update_id"]
    joined_df = _as_of_join(
        snapshots,
        F.col("snapshot_month"),
        sector_changes,
        ["company_id"],
        order,
        "move",
    )
    return joined_df.filter(F.col("move.sector_id") != F.col("sector_id")).select(
        *SNAPSHOT_KEY,
        F.col("sector_id").alias("old_sector_id"),
        F.col("move.sector_id").alias("new_sector_id"),
        F.col("band").alias("old_band"),
        classify_band(saudi_ratio(), F.col("move")).alias("new_band"),
    )
