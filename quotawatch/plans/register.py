"""Employer register jobs: update merging, change history, deduplication and ownership."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import REPORT_MONTH
from quotawatch.incremental import replace_register
from quotawatch.operators import duplicates, ownership, register
from quotawatch.plans.common import publish, read_snapshots
from quotawatch.session import run_concurrently
from quotawatch.sources.inputs import read_input
from quotawatch.sources.scratch import scratch_scope
from quotawatch.sources.store import Store
from quotawatch.sources.tables import (
    APPLIED_UPDATES,
    COMPANIES,
    COMPANY_HISTORY,
    QUARANTINED_UPDATES,
)


def merge_company_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge company updates into the stored register and quarantine the invalid ones.

    A store without a register is initialized from the raw input. Stored snapshots are restated in
    the same release, and later loads preserve the updates until the next full load. The merge is
    idempotent. Returns the updated register with the merge action for each company.
    """
    updates = read_input(spark, data_dir, "company_updates")
    store = Store(spark, store_dir)
    if COMPANIES not in store:
        store.replace(COMPANIES, read_input(spark, data_dir, "companies"))
        store.publish()
    existing_companies = store.read(COMPANIES)
    latest_updates = register.latest_updates(
        store.read(APPLIED_UPDATES).unionByName(updates)
    )
    run_concurrently(
        spark,
        lambda: store.replace(APPLIED_UPDATES, latest_updates),
        lambda: store.upsert(QUARANTINED_UPDATES, register.rejected_updates(updates)),
    )
    with scratch_scope():
        merged_companies = register.apply_updates(
            existing_companies, store.read(APPLIED_UPDATES)
        )
        replace_register(store, (COMPANIES, merged_companies))
    store.publish()
    return register.with_merge_action(store.read(COMPANIES), existing_companies)


def build_company_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each company's name, city, sector and size."""
    with scratch_scope():
        periods = register.company_history(
            *_read_companies_and_updates(spark, data_dir)
        )
        [history] = publish(spark, store_dir, (COMPANY_HISTORY, periods))
    return history


def namesake_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with the same name and city, which look like one employer in a report."""
    return duplicates.namesake_companies(read_input(spark, data_dir, "companies"))


def match_duplicate_employers(
    spark: SparkSession, data_dir: str, min_score: float = 0.0
) -> DataFrame:
    """Assign one employer ID to duplicate company records, allowing for typos and name changes."""
    return duplicates.match_duplicate_employers(
        *_read_companies_and_updates(spark, data_dir), min_score
    )


def consolidate_employers(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    tolerance: float = 0.05,
) -> DataFrame:
    """Deduplicate each employer's headcount where its records agree, and flag conflicts."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    employers = match_duplicate_employers(spark, data_dir)
    return duplicates.consolidate_employers(snapshots, employers, month, tolerance)


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ultimate owner and its depth in the ownership hierarchy."""
    companies = read_input(spark, data_dir, "companies").select("company_id")
    return ownership.with_ultimate_owner(
        companies, read_input(spark, data_dir, "company_owners")
    )


def _read_companies_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "companies"), read_input(
        spark, data_dir, "company_updates"
    )
