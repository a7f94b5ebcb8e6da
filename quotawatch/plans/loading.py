"""Jobs that load the store: full loads, incremental monthly loads and late-filing upserts."""

from __future__ import annotations

import logging
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.database import (
    Database,
    ingest_tables,
    read_tables,
    refresh_tables,
    row_counts,
)
from quotawatch.defaults import LATE_FILING_CUTOFF, REPORT_MONTH
from quotawatch.functions.aggregates import staff_totals
from quotawatch.functions.months import (
    start_of_day,
    month_literal,
    start_of_month,
    shift_month,
)
from quotawatch.incremental import sync_register, merge_snapshots, replace_months
from quotawatch.operators.filings import (
    repartition_by_company,
    outcomes_by_month,
    rejected_filings,
)
from quotawatch.operators.skew import find_hot_keys_from_counts
from quotawatch.operators.snapshots import (
    FILING_ORDER,
    build_banded_snapshots,
    find_count_changes,
    snapshot_keys,
)
from quotawatch.operators.validation import aggregate_filing_checks, validate_tables
from quotawatch.session import estimate_input_bytes, run_concurrently, small_tasks
from quotawatch.sources.inputs import read_core
from quotawatch.sources.scratch import materialize, create_scratch_folder, scratch_scope
from quotawatch.sources.store import Store
from quotawatch.sources.tables import (
    COMPANIES,
    LOAD_LEDGER,
    QUARANTINED_FILINGS,
    SECTORS,
    SNAPSHOT_CHANGES,
    SNAPSHOTS,
    VIOLATIONS,
)

log = logging.getLogger(__name__)


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored sectors, companies and snapshots from the raw inputs.

    The inputs are validated first. Violations are stored and logged, and invalid filings are
    quarantined, but neither fails the load. All tables are published in a single release, so the
    job can be safely interrupted and rerun at any point. Returns the stored snapshots.
    """
    inputs = read_core(spark, data_dir)
    store = Store(spark, store_dir)
    with scratch_scope(), small_tasks(spark, estimate_input_bytes(inputs[0])):
        database = _ingest_and_validate(store, *inputs)
        for violation in (
            store.read(VIOLATIONS).filter(F.col("violations") > 0).collect()
        ):
            log.info("%s: %s is violated by %d rows", *violation)
        refresh_tables(database, store)
    for table_count in row_counts(read_tables(store).tables).collect():
        log.info("stored %s with %d rows", *table_count)
    return store.read(SNAPSHOTS).drop(*FILING_ORDER)


def _ingest_and_validate(
    store: Store, headcounts: DataFrame, *dimensions: DataFrame
) -> Database:
    """Build the tables and write the violations and rejected filings.

    The per-company filing checks are materialized once and reused by all three steps.
    """
    inputs = (headcounts, *dimensions)
    filing_checks = materialize(aggregate_filing_checks(headcounts))
    hot_keys = find_hot_keys_from_counts(filing_checks, "company_id")
    database, *_ = run_concurrently(
        store.spark,
        lambda: ingest_tables(
            repartition_by_company(headcounts, hot_keys), *dimensions
        ),
        lambda: store.replace(
            VIOLATIONS, validate_tables(*inputs, filing_checks).hint("rebalance")
        ),
        lambda: store.replace(
            QUARANTINED_FILINGS, rejected_filings(*inputs, hot_keys, filing_checks)
        ),
    )
    return database


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a load would read and store per table, without writing anything."""
    headcounts, companies, sectors = read_core(spark, data_dir)
    raw_tables = {
        SECTORS.name: sectors,
        COMPANIES.name: companies,
        SNAPSHOTS.name: headcounts,
    }
    output_tables = {
        **raw_tables,
        SNAPSHOTS.name: snapshot_keys(headcounts, companies, sectors),
    }
    rows_read = row_counts(raw_tables).withColumnRenamed("row_count", "rows_read")
    return rows_read.join(row_counts(output_tables), "table_name")


def close_month(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: date = REPORT_MONTH,
    provisional_days: int = 4,
) -> DataFrame:
    """Rebuild one month's stored snapshots from all of its filings.

    A store without snapshots is first initialized with the earlier months, plus provisional
    snapshots from filings made within ``provisional_days`` of month end. The job is idempotent.
    Other months are only updated for companies affected by a change in the register. Returns the
    stored company counts and headcounts per month and band.
    """
    headcounts, companies, sectors = read_core(spark, data_dir)
    store = Store(spark, store_dir)
    snapshot_month = F.col("snapshot_month")
    next_month = shift_month(month, 1)
    is_earlier = snapshot_month < month_literal(month)
    is_target_month = ~is_earlier & (snapshot_month < month_literal(next_month))

    with scratch_scope():
        dimensions = sync_register(store, companies, sectors)
        if SNAPSHOTS not in store:
            is_provisional = F.col("filed_at") < start_of_day(
                next_month + timedelta(provisional_days)
            )
            _load_filings(
                store,
                None,
                headcounts.filter(is_earlier | (is_target_month & is_provisional)),
                *dimensions,
            )
            store.publish()
        _load_filings(
            store, [str(month)], headcounts.filter(is_target_month), *dimensions
        )
    store.publish()
    return (
        store.read(SNAPSHOTS)
        .groupBy("snapshot_month", "band")
        .agg(F.count("*").alias("num_companies"), *staff_totals())
    )


def upsert_late_filings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: date = LATE_FILING_CUTOFF,
) -> DataFrame:
    """Upsert filings made on or after ``since`` into the stored snapshots and return the changes.

    A store without snapshots is first initialized with all filings made before that date. Only
    months with late filings are read, and existing snapshots are only rewritten when a newer
    filing supersedes them, so the upsert is idempotent. Returns the before and after values of
    snapshots that were inserted or whose counts changed.
    """
    headcounts, companies, sectors = read_core(spark, data_dir)
    store = Store(spark, store_dir)
    is_late = F.col("filed_at") >= start_of_day(since)
    with scratch_scope():
        dimensions = sync_register(store, companies, sectors)
        if SNAPSHOTS not in store:
            _load_filings(store, None, headcounts.filter(~is_late), *dimensions)
            store.publish()
        late_inputs = (headcounts.filter(is_late), *dimensions)
        upserted, _ = run_concurrently(
            spark,
            lambda: merge_snapshots(store, build_banded_snapshots(*late_inputs)),
            lambda: store.upsert(QUARANTINED_FILINGS, rejected_filings(*late_inputs)),
        )
        store.replace(SNAPSHOT_CHANGES, find_count_changes(upserted))
    store.publish()
    return store.read(SNAPSHOT_CHANGES)


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact all upserts into the monthly partitions so that reads no longer need to merge them.

    Returns the folders that the new release no longer references. Deleting them is left to the
    storage retention policy, since readers of an older release may still need them.
    """
    store = Store(spark, store_dir)
    store.compact(SNAPSHOTS)
    store.publish()
    return spark.createDataFrame(
        [(path,) for path in store.unused_paths()], "folder STRING"
    )


def _load_filings(store: Store, months: list[str] | None, *inputs: DataFrame) -> None:
    """Overwrite ``months`` (all if None) from filings and dimensions, quarantining invalid rows."""
    run_concurrently(
        store.spark,
        lambda: replace_months(store, build_banded_snapshots(*inputs), months),
        lambda: store.upsert(QUARANTINED_FILINGS, rejected_filings(*inputs)),
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    months_per_release: int = 12,
    stop_at: float = 1.0,
) -> DataFrame:
    """Load the months not yet recorded in the load ledger, oldest first.

    Each batch of whole months is published together with its ledger rows, so an interrupted run
    loses only the release in progress and the next run resumes from there. ``stop_at`` ends the
    run early once that fraction of all months is loaded. Returns the ledger.
    """
    headcounts, companies, sectors = read_core(spark, data_dir)
    store = Store(spark, store_dir)
    months = _distinct_months(headcounts, "snapshot_month")
    loaded = set(_distinct_months(store.read(LOAD_LEDGER), "load_month"))
    pending = [
        month
        for month in months[: math.ceil(len(months) * stop_at)]
        if month not in loaded
    ]
    with scratch_scope():
        dimensions = sync_register(store, companies, sectors) if pending else ()
    for offset in range(0, len(pending), months_per_release):
        batch = pending[offset : offset + months_per_release]
        with scratch_scope():
            _load_months(store, batch, headcounts, *dimensions)
        store.publish()
        log.info("loaded %s to %s", batch[0], batch[-1])
    return store.read(LOAD_LEDGER)


def backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    stop_at: float = 0.5,
) -> DataFrame:
    """Run a partial backfill, then resume it in a second run that shares only the store."""
    store_dir = store_dir or create_scratch_folder(spark, "store")
    backfill(spark, data_dir, store_dir, stop_at=stop_at)
    return backfill(spark, data_dir, store_dir)


def _distinct_months(df: DataFrame, column: str) -> list[str]:
    """Return the distinct calendar months in a date column, oldest first."""
    months = df.select(start_of_month(F.col(column)).alias("month")).dropna().distinct()
    with_sort_key = months.select(F.unix_date("month"), F.col("month").cast("string"))
    return [month for _, month in sorted(with_sort_key.collect())]


def _load_months(
    store: Store,
    months: list[str],
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
) -> None:
    """Write the snapshots and ledger rows for a batch of whole months."""
    snapshot_month = F.col("snapshot_month")
    month_starts = [F.lit(month).cast("date") for month in months]
    # The range filter enables file skipping; isin excludes already loaded months within the range.
    in_range = snapshot_month.between(month_starts[0], F.last_day(month_starts[-1]))
    inputs = (
        headcounts.filter(
            in_range & start_of_month(snapshot_month).isin(*month_starts)
        ),
        companies,
        sectors,
    )
    outcomes, _ = run_concurrently(
        store.spark,
        lambda: materialize(outcomes_by_month(*inputs)),
        lambda: _load_filings(store, months, *inputs),
    )
    stored_totals = (
        store.read(SNAPSHOTS, months)
        .groupBy(snapshot_month.alias("load_month"))
        .agg(F.count("*").alias("snapshots_stored"), *staff_totals())
    )
    store.append(
        LOAD_LEDGER, outcomes.join(stored_totals, "load_month", "left").fillna(0)
    )
