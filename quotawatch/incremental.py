"""Incremental store updates that keep the tables consistent with each other.

In every release, each snapshot has a unique id, references a stored company in a stored sector,
and is banded by that sector's thresholds. Publishing the changes is left to the calling job.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.database import LAST_SNAPSHOT_ID, to_storage_schema
from quotawatch.functions.quota import THRESHOLDS
from quotawatch.operators.filings import rejected_filings
from quotawatch.operators.ordering import with_row_numbers
from quotawatch.operators.register import apply_updates
from quotawatch.operators.sieve import split_by_key_filter
from quotawatch.operators.snapshots import (
    SNAPSHOT_KEY,
    build_banded_snapshots,
    find_snapshot_upserts,
)
from quotawatch.session import run_concurrently
from quotawatch.sources.scratch import materialize, materialize_counting
from quotawatch.sources.store import Store, Table
from quotawatch.sources.tables import (
    APPLIED_UPDATES,
    COMPANIES,
    QUARANTINED_FILINGS,
    SECTORS,
    SNAPSHOTS,
)


def sync_register(
    store: Store, companies: DataFrame, sectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the companies and sectors to the store if they changed, and return the stored tables.

    Any company updates already merged into the store are first reapplied to ``companies``.
    """
    if APPLIED_UPDATES in store:
        companies = apply_updates(companies, store.read(APPLIED_UPDATES))
    incoming = [(COMPANIES, companies), (SECTORS, sectors)]
    if changed := [
        (table, df) for table, df in incoming if _differs_from_stored(store, table, df)
    ]:
        replace_register(store, *changed)
    return store.read(COMPANIES), store.read(SECTORS)


def _differs_from_stored(store: Store, table: Table, df: DataFrame) -> bool:
    if table not in store:
        return True
    stored_df = store.read(table)
    signed_df = stored_df.withColumn("sign", F.lit(1)).union(
        df.select(*stored_df.columns, F.lit(-1))
    )
    count_diff_df = signed_df.groupBy(stored_df.columns).agg(
        F.sum("sign").alias("balance")
    )
    return not count_diff_df.filter("balance != 0").isEmpty()


def replace_register(store: Store, *tables: tuple[Table, DataFrame]) -> None:
    """Overwrite the companies or sectors, and restate companies whose thresholds changed.

    Their snapshots' bands are recomputed. Snapshots of companies that are no longer registered are
    quarantined, and quarantined filings of newly registered companies are reprocessed.
    """
    old_floors_df = _get_company_floors(store, "before")
    run_concurrently(
        store.spark, *[partial(store.replace, table, df) for table, df in tables]
    )
    if SNAPSHOTS in store:
        comparison_df = old_floors_df.join(
            _get_company_floors(store, "after"), "company_id", "full"
        )
        changed_ids = comparison_df.filter(
            ~F.col("before").eqNullSafe(F.col("after"))
        ).select("company_id")
        changed_ids, num_changed = materialize_counting(changed_ids)
        if num_changed:
            _restate_snapshots(store, changed_ids)


def _get_company_floors(store: Store, alias: str) -> DataFrame:
    joined_df = store.read(COMPANIES).join(store.read(SECTORS), "sector_id", "left")
    return joined_df.select("company_id", F.struct(*THRESHOLDS).alias(alias))


def _restate_snapshots(store: Store, changed_ids: DataFrame) -> None:
    quarantine_df = store.read(QUARANTINED_FILINGS)
    all_filings_df = store.read(SNAPSHOTS).unionByName(
        quarantine_df, allowMissingColumns=True
    )
    columns = quarantine_df.drop("reason").columns
    affected_df = materialize(
        all_filings_df.join(changed_ids, "company_id", "semi").select(columns)
    )
    inputs = (affected_df, store.read(COMPANIES), store.read(SECTORS))
    months = store.partitions_touched(SNAPSHOTS, affected_df)
    restated_df = _resolve_snapshot_ids(store, build_banded_snapshots(*inputs), months)
    unaffected_df = store.read(SNAPSHOTS, months).join(
        changed_ids, "company_id", "anti"
    )
    rejected_df = rejected_filings(*inputs).unionByName(
        quarantine_df.join(changed_ids, "company_id", "anti")
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(
            SNAPSHOTS, unaffected_df.unionByName(restated_df), months
        ),
        lambda: store.replace(QUARANTINED_FILINGS, rejected_df),
    )


def replace_months(
    store: Store, snapshots: DataFrame, months: Collection[str] | None
) -> None:
    """Overwrite the given month partitions (all if ``None``), preserving existing snapshot ids."""
    store.replace(SNAPSHOTS, _resolve_snapshot_ids(store, snapshots, months), months)


def merge_snapshots(store: Store, snapshots: DataFrame) -> DataFrame:
    """Upsert new or more recent snapshots, and return them with the replaced values in ``old``.

    Only the affected month partitions are scanned, and only snapshots whose key may already be
    stored are shuffled for comparison.
    """
    incoming_df = materialize(to_storage_schema(snapshots).drop("snapshot_id"), "zstd")
    if months := store.partitions_touched(SNAPSHOTS, incoming_df):
        keys_df = incoming_df.filter(
            F.col("snapshot_month").cast("string").isin(months)
        )
        stored_df = materialize(store.read(SNAPSHOTS, months, keys_df))
        candidates_df, unmatched_df = split_by_key_filter(
            incoming_df, stored_df, SNAPSHOT_KEY
        )
        newer_df = materialize(find_snapshot_upserts(candidates_df, stored_df))
        upserts_df = newer_df.unionByName(unmatched_df, allowMissingColumns=True)
    else:
        upserts_df = find_snapshot_upserts(incoming_df, store.read(SNAPSHOTS, months))
    output_df = upserts_df.drop("old")
    is_new = F.col("snapshot_id").isNull()
    updates_df = output_df.filter(~is_new).hint("rebalance", "snapshot_month")
    store.upsert(
        SNAPSHOTS,
        updates_df.union(_assign_new_ids(store, output_df.filter(is_new))),
        arranged=True,
    )
    return upserts_df


def _resolve_snapshot_ids(
    store: Store, snapshots: DataFrame, months: Collection[str] | None
) -> DataFrame:
    existing_ids = store.read(SNAPSHOTS, months).select(*SNAPSHOT_KEY, "snapshot_id")
    joined_df = (
        to_storage_schema(snapshots)
        .drop("snapshot_id")
        .join(existing_ids, SNAPSHOT_KEY, "left")
    )
    return _assign_new_ids(store, materialize(joined_df))


def _assign_new_ids(store: Store, snapshots: DataFrame) -> DataFrame:
    """Assign the next sequential ids to snapshots that have none, ordered by month and company.

    ``snapshots`` must be materialized. Months loaded in order get the same ids regardless of how
    they are batched into runs.
    """
    is_new = F.col("snapshot_id").isNull()
    if not (num_new := snapshots.filter(is_new).count()):
        return snapshots
    if (last_id := store.counters.get(LAST_SNAPSHOT_ID)) is None:
        last_id = store.read(SNAPSHOTS).agg(F.max("snapshot_id")).first()[0] or 0
    store.counters[LAST_SNAPSHOT_ID] = last_id + num_new
    new_df = with_row_numbers(snapshots.filter(is_new), "place", SNAPSHOT_KEY[::-1])
    new_df = new_df.withColumn("snapshot_id", F.col("place") + last_id)
    return snapshots.filter(~is_new).union(new_df.select(snapshots.columns))
