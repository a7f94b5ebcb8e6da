"""Individual load steps exposed as standalone jobs, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotawatch import database
from quotawatch.functions.quota import PLATINUM_FLOOR
from quotawatch.operators import snapshots
from quotawatch.operators.snapshots import HEADCOUNTS, SNAPSHOT_KEY
from quotawatch.sources.inputs import read_core, read_input
from quotawatch.sources.scratch import materialize, scratch_scope
from quotawatch.sources.store import Store
from quotawatch.sources.tables import SNAPSHOTS


def derive_saudi_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Saudi share, to four decimal places, of each company's latest filing per month.

    Unregistered companies are included.
    """
    latest = snapshots.latest_filings(read_input(spark, data_dir, "headcounts"))
    return snapshots.derive_saudi_pct(latest).select(
        *SNAPSHOT_KEY, *HEADCOUNTS, "saudi_pct"
    )


def classify_bands(
    spark: SparkSession, data_dir: str, platinum: float = PLATINUM_FLOOR
) -> DataFrame:
    """Classify every snapshot into a band, optionally overriding the Platinum floor."""
    banded = snapshots.build_banded_snapshots(*read_core(spark, data_dir), platinum)
    return banded.select(*SNAPSHOT_KEY, "sector_id", *HEADCOUNTS, "band")


def assign_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that a full load assigns to each company and month."""
    keys = materialize(snapshots.snapshot_keys(*read_core(spark, data_dir)))
    return snapshots.assign_snapshot_ids(keys)


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table that a full load would store, with each row's source filing."""
    return database.ingest_tables(*read_core(spark, data_dir)).monthly_snapshots


def refresh_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the three stored tables without validating the inputs, and return row counts."""
    store = Store(spark, store_dir)
    _load_raw_inputs(store, data_dir)
    return database.row_counts(database.read_tables(store).tables)


def read_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read the stored snapshots joined to company and sector, loading the store first if empty."""
    store = Store(spark, store_dir)
    if SNAPSHOTS not in store:
        _load_raw_inputs(store, data_dir)
    dimension_cols = [
        "company_name",
        "city",
        "size_cat",
        "sector_id",
        "sector_name",
        "sector_code",
    ]
    return database.read_tables(store).snapshots.select(
        "snapshot_id", *SNAPSHOT_KEY, *dimension_cols, *HEADCOUNTS, "saudi_pct", "band"
    )


def _load_raw_inputs(store: Store, data_dir: str) -> None:
    with scratch_scope():
        database.refresh_tables(
            database.ingest_tables(*read_core(store.spark, data_dir)), store
        )
