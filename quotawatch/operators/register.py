"""Apply CDC updates to the employer register and build its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.ordering import RANGE_ID_COLUMN, assign_range_ids
from quotawatch.sources.scratch import materialize

ATTRIBUTES = ["company_name", "city", "sector_id", "size_cat"]


def is_upsert() -> Column:
    return F.col("change_type") == "upsert"


def _update_rejection_reason() -> Column:
    is_known_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return F.when(F.col("company_id").isNull(), "missing_company").when(
        ~is_known_type, "unknown_change_type"
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a ``company_id`` and a change type of exactly ``upsert`` or ``delete``."""
    return updates.filter(_update_rejection_reason().isNull())


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates, deduplicated, with a rejection ``reason``."""
    return (
        updates.withColumn("reason", _update_rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each company."""
    return get_latest_per_key(
        valid_updates(updates), ["company_id"], ["changed_at", "update_id"]
    )


def apply_updates(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each company's latest update into the register. Duplicate updates have no effect."""
    update_struct = F.struct("change_type", *ATTRIBUTES).alias("update")
    latest_df = latest_updates(updates).select("company_id", update_struct)
    update = F.col("update")
    return (
        companies.join(latest_df, "company_id", "full")
        .filter(~update["change_type"].eqNullSafe("delete"))
        .select(
            "company_id",
            *[
                F.when(update.isNull(), F.col(name)).otherwise(update[name]).alias(name)
                for name in ATTRIBUTES
            ],
        )
    )


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each company in ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    previous_df = before.select("company_id", F.struct(ATTRIBUTES).alias("earlier"))
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.struct(ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_df, "company_id", "left").select(
        *after.columns, action.alias("merge_action")
    )


def company_history(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per company and continuous period of equal attributes.

    ``valid_from`` is null for rows from the initial register. ``valid_to`` is exclusive, and null
    for the current version.

    Updates are too skewed for a window partitioned by company: one company may have a third of
    them. The timeline is instead range-partitioned, changes are detected and versioned within each
    range, and the results are reconciled across ranges using ``_get_range_boundary_states``.
    """
    timeline = assign_range_ids(
        _build_state_timeline(companies, updates), "company_id", "changed_at"
    )
    continues_period = F.col("is_first") & F.col("continues").eqNullSafe(True)
    return (
        _filter_state_changes(timeline)
        .join(
            _get_range_boundary_states(timeline),
            ["company_id", RANGE_ID_COLUMN],
            "left",
        )
        .filter(F.col("state").isNotNull() & ~continues_period)
        .select(
            "company_id",
            (F.col("version_here") + F.zeroifnull("version_offset")).alias(
                "version_no"
            ),
            "state.*",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_here", "next_beyond").alias("valid_to"),
        )
    )


def _build_state_timeline(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each company's initial state and its state after each update; null after a delete."""
    deduped_updates = get_latest_per_key(
        valid_updates(updates), ["company_id", "changed_at"], ["update_id"]
    )
    state = F.struct(ATTRIBUTES)
    return companies.select("company_id", state.alias("state")).unionByName(
        deduped_updates.select(
            "company_id", F.when(is_upsert(), state).alias("state"), "changed_at"
        ),
        allowMissingColumns=True,
    )


def _filter_state_changes(timeline: DataFrame) -> DataFrame:
    """Keep each company's first row per range partition and any later rows that change its state."""
    state = F.col("state")
    range_window = Window.partitionBy("company_id", RANGE_ID_COLUMN).orderBy(
        "changed_at"
    )
    return (
        timeline.withColumns(
            {
                "is_first": F.row_number().over(range_window) == 1,
                "repeats": state.eqNullSafe(F.lag(state).over(range_window)),
            }
        )
        .filter(F.col("is_first") | ~F.col("repeats"))
        .withColumns(
            {
                "version_here": F.count(state).over(range_window),
                "next_here": F.lead("changed_at").over(range_window),
            }
        )
    )


def _get_range_boundary_states(timeline: DataFrame) -> DataFrame:
    """Compute per-range corrections for companies that span several range partitions.

    ``continues`` is true if the range's first row repeats the preceding state,
    ``version_offset`` converts range-local version numbers to company-wide ones, and
    ``next_beyond`` is the timestamp of the first state change in a later range. A company can span
    ranges only if it is the first in one, and only its first and last change per range are needed.
    """
    boundary_companies = timeline.groupBy(RANGE_ID_COLUMN).agg(
        F.min("company_id").alias("company_id")
    )
    state_changes = _filter_state_changes(
        timeline.join(materialize(boundary_companies), "company_id", "left_semi")
    )

    company_window = Window.partitionBy("company_id").orderBy(
        RANGE_ID_COLUMN, "changed_at"
    )
    reverse_window = Window.partitionBy("company_id").orderBy(F.desc(RANGE_ID_COLUMN))
    preceding_window, following_window = (
        w.rowsBetween(Window.unboundedPreceding, -1)
        for w in (company_window, reverse_window)
    )
    state = F.col("state")
    continues = F.col("continues")
    is_last = F.col("next_here").isNull()

    prior_version_count = F.sum(F.when(is_last, F.col("version_here"))).over(
        preceding_window
    )
    duplicate_version_count = F.count(F.when(continues, state)).over(company_window)
    first_change_at = F.when(continues, F.col("next_here")).otherwise(
        F.col("changed_at")
    )
    return (
        state_changes.filter(F.col("is_first") | is_last)
        .withColumn(
            "continues",
            F.col("is_first") & state.eqNullSafe(F.lag(state).over(company_window)),
        )
        .withColumn(
            "version_offset",
            F.zeroifnull(prior_version_count) - duplicate_version_count,
        )
        .filter("is_first")
        .withColumn("next_beyond", F.min(first_change_at).over(following_window))
        .select(
            "company_id", RANGE_ID_COLUMN, "continues", "version_offset", "next_beyond"
        )
    )
