"""Shared job helpers for reading snapshots and publishing output tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotawatch.database import read_tables
from quotawatch.operators.snapshots import build_banded_snapshots, filter_months
from quotawatch.session import run_concurrently, estimate_sort_tasks
from quotawatch.sources.inputs import read_core
from quotawatch.sources.store import Store, Table

log = logging.getLogger(__name__)


def read_snapshots(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return banded snapshots joined to company and sector, optionally filtered to ``month``.

    Reads from the store if ``store_dir`` is set, otherwise derives them lazily from the raw inputs.
    """
    if store_dir is None:
        headcounts, *dimensions = read_core(spark, data_dir)
        num_tasks = estimate_sort_tasks(headcounts) if month is None else None
        return build_banded_snapshots(
            headcounts, *dimensions, month=month, tasks=num_tasks
        )
    snapshots = read_tables(Store(spark, store_dir)).snapshots
    return snapshots if month is None else filter_months(snapshots, month)


def publish(
    spark: SparkSession, location: str | None, *outputs: tuple[Table, DataFrame]
) -> list[DataFrame]:
    """Overwrite the given tables at ``location`` in a single release and read them back."""
    store = Store(spark, location)
    run_concurrently(
        spark, *[partial(store.replace, table, df) for table, df in outputs]
    )
    store.publish()
    for table, _ in outputs:
        log.info("published %s in %s", table.name, ", ".join(store.paths(table)))
    return [store.read(table) for table, _ in outputs]
