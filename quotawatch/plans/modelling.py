"""Model fitting jobs. Models that can be evaluated publish quality metrics with their results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotawatch.defaults import (
    FORECAST_ORIGIN,
    PREVIOUS_MONTH,
    REPORT_MONTH,
    REPORT_YEAR,
)
from quotawatch.models import downgrades, expected_share, forecast, peers, trajectories
from quotawatch.plans.common import read_snapshots
from quotawatch.sources.scratch import materialize_result, scratch_scope
from quotawatch.sources.store import Store, Table

log = logging.getLogger(__name__)


def predict_downgrade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = PREVIOUS_MONTH,
) -> DataFrame:
    """Predict each company's downgrade probability after ``month``, training on data up to it."""
    store = Store(spark, out_dir)
    with scratch_scope():
        predictions = downgrades.predict_downgrade(
            read_snapshots(spark, data_dir), month
        )
        return _publish_with_summary(
            store, "downgrade_risks", predictions, downgrades.quality
        )


def forecast_company_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = FORECAST_ORIGIN,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast each company's share for the months after ``month``, alongside the actual values."""
    store = Store(spark, out_dir)
    with scratch_scope():
        forecasts = forecast.forecast_share(
            read_snapshots(spark, data_dir), month, months_ahead
        )
        return _publish_with_summary(store, "forecasts", forecasts, forecast.errors)


def cluster_share_trajectories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster companies by their share trajectory over a year, such as rising, falling or flat."""
    trajectories_df = trajectories.build_yearly_trajectories(
        read_snapshots(spark, data_dir), year
    )
    store = Store(spark, out_dir)
    with scratch_scope():
        assignments, centroids = trajectories.cluster_trajectories(
            trajectories_df, clusters, seed
        )
        return _publish_with_summary(
            store, "trajectories", assignments, lambda _: centroids
        )


def approx_closest_peers(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    count: int = 5,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find each company's approximate nearest neighbours in its sector by share trajectory."""
    trajectories_df = trajectories.build_yearly_trajectories(
        read_snapshots(spark, data_dir), year
    )
    return materialize_result(
        lambda: peers.find_nearest_peers(trajectories_df, count, tolerance)
    )


def expected_share_by_profile(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Estimate each company's expected share jointly from its sector, city and size."""
    return expected_share.expected_share(
        read_snapshots(spark, data_dir, month=month), month
    )


def _publish_with_summary(
    store: Store,
    name: str,
    result: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish a result together with a small summary table, and log the summary rows."""
    result_table = Table.shaped_like(name, result)
    store.replace(result_table, result)
    summary = summarize(store.read(result_table))
    summary_table = Table.shaped_like(f"{name}_summary", summary)
    store.replace(summary_table, summary)
    store.publish()
    for row in store.read(summary_table).collect():
        log.info("%s: %s", summary_table.name, row.asDict())
    return store.read(result_table)
