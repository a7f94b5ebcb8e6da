"""Publish reports and exports. Each is written to its own directory, which a rerun replaces."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.database import read_tables, row_counts
from quotawatch.defaults import PREVIOUS_MONTH, REPORT_MONTH, START_MONTH
from quotawatch.operators import reports
from quotawatch.operators.documents import company_documents
from quotawatch.plans.common import read_snapshots
from quotawatch.plans.loading import build_database
from quotawatch.session import estimate_input_bytes, small_tasks
from quotawatch.sources.exports import export
from quotawatch.sources.inputs import read_core
from quotawatch.sources.scratch import create_scratch_folder
from quotawatch.sources.store import Store, Table
from quotawatch.sources.tables import BAND_ROSTERS, COMPANY_DOCUMENTS


def publish_reports(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    month: date = REPORT_MONTH,
    previous_month: date = PREVIOUS_MONTH,
    start_month: date = START_MONTH,
) -> DataFrame:
    """Write the sixteen reports from a single store release, one directory per report.

    Reading a report's files in name order preserves its row order. Returns each report's row count.
    """
    database = read_tables(Store(spark, store_dir))
    facts = database.monthly_snapshots
    snapshots = database.snapshots
    builders = {
        "1a": partial(reports.headcount_snapshot, snapshots, month),
        "1b": partial(reports.workforce_by_city, snapshots, month),
        "1c": partial(reports.largest_employers, snapshots, month),
        "2a": partial(reports.company_bands, snapshots, month),
        "2b": partial(reports.band_distribution, facts, month),
        "2c": partial(reports.sector_benchmark, snapshots, month),
        "3a": partial(reports.hire_gap, snapshots, month),
        "3b": partial(reports.downgrade_risk, snapshots, month, previous_month),
        "3c": partial(reports.compliance_summary, facts, month),
        "4a": partial(reports.workforce_by_sector, snapshots, month),
        "4b": partial(reports.sector_noncompliance, snapshots),
        "4c": partial(reports.sector_compliance_rate, snapshots),
        "5a": partial(reports.monthly_trend, facts),
        "5b": partial(reports.company_mom_change, snapshots),
        "5c": partial(reports.band_movement, snapshots, start_month, month),
        "5d": partial(reports.best_worst_month, snapshots),
    }
    names = [builder.func.__name__ for builder in builders.values()]
    results = [builder() for builder in builders.values()]
    with small_tasks(spark, estimate_input_bytes(facts)):
        exported_dfs = export(
            spark, out_dir, *zip(map(Table.shaped_like, names, results), results)
        )
    report_ids = F.map_from_arrays(F.lit(names), F.lit(list(builders)))
    return row_counts(dict(zip(names, exported_dfs))).select(
        report_ids[F.col("table_name")].alias("report_id"),
        F.col("table_name").alias("report_name"),
        "row_count",
    )


def run_report_pack(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
    month: date = REPORT_MONTH,
    previous_month: date = PREVIOUS_MONTH,
    start_month: date = START_MONTH,
) -> DataFrame:
    """Rebuild the store from the raw inputs, then publish the sixteen reports from it."""
    store_dir = store_dir or create_scratch_folder(spark, "store")
    build_database(spark, data_dir, store_dir)
    return publish_reports(
        spark, store_dir, out_dir, month, previous_month, start_month
    )


def query_store(spark: SparkSession, store_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL on a store's ``sectors``, ``companies`` and ``monthly_snapshots``."""
    read_tables(Store(spark, store_dir)).create_views()
    return spark.sql(sql)


def export_band_rosters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Export companies as CSV partitioned by band, and return the exported rows."""
    snapshots = read_snapshots(spark, data_dir, month=month)
    [rosters] = export(spark, out_dir, (BAND_ROSTERS, snapshots))
    return rosters


def export_company_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each company's full history as one JSON line, and return the exported rows."""
    documents = company_documents(*read_core(spark, data_dir))
    [exported_df] = export(spark, out_dir, (COMPANY_DOCUMENTS, documents))
    return exported_df
