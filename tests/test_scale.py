"""Scalability tests: pruning, reduction before shuffles and skew handling."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from quotawatch.cli import get_all_jobs
from quotawatch.operators import skew
from quotawatch.operators.ordering import with_running_totals
from quotawatch.plans import loading, preparation
from quotawatch.session import tune_shuffle_partitions
from quotawatch.statements import get_job_sql
from tests.support import (
    assert_same_table,
    executed_plan,
    make_df,
    run_sql,
    sorted_rows,
)

JOBS = get_all_jobs()
REPORTS = [name for name, job in JOBS.items() if job.__module__.endswith(".reports")]


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the plans that Spark and the library use for tables too large to broadcast."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_filings_once_and_deduplicates_before_shuffle(
    spark, small_dir, name
):
    plan = executed_plan(JOBS[name](spark, small_dir))
    [scan] = re.findall(r"FileScan parquet \[filing_id[^\]]*\]", plan)
    assert "remark" not in scan
    assert re.search(
        r"Exchange hashpartitioning\(company_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["hire_gap", "band_movement", "peer_benchmark"])
def test_month_filter_is_pushed_down(spark, small_dir, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = executed_plan(JOBS[name](spark, small_dir))
    [scan] = re.findall(r"FileScan parquet \[filing_id.*", plan)
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(snapshot_month", scan)


@pytest.fixture(scope="module")
def loaded_store(spark, small_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("loaded"))
    preparation.refresh_tables(spark, small_dir, store_dir)
    return store_dir


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_from_store_without_raw_input(spark, small_dir, loaded_store, name):
    result = JOBS[name](spark, "nowhere", store_dir=loaded_store)
    assert_same_table(result.toArrow(), run_sql(small_dir, get_job_sql(JOBS[name])))


def test_store_read_prunes_month_partitions(spark, small_dir, loaded_store):
    plan = executed_plan(JOBS["hire_gap"](spark, small_dir, store_dir=loaded_store))
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_month#\d+ = 2023-12-01", plan)


@pytest.mark.parametrize("name", ["headcount_snapshot", "company_bands", "hire_gap"])
def test_join_reuses_shuffle_of_monthly_filings(spark, small_dir, as_if_large, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(company_id", plan)) == 2


def test_full_load_scans_filings_four_times(spark, small_dir, monkeypatch):
    plans = []

    def capture_plans(cls, action, get_df):
        def wrapper(self, *args, original=getattr(cls, action), **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().optimizedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("save", "parquet"):
        capture_plans(DataFrameWriter, action, lambda writer: writer._df)
    for action in ("collect", "count"):
        capture_plans(type(spark.range(0)), action, lambda df: df)
    loading.build_database(spark, small_dir)
    assert sum(plan.count("Relation [filing_id") for plan in plans) == 4


@pytest.mark.parametrize(
    "name",
    [
        "assign_snapshot_ids",
        "classify_filings",
        "gap_concentration",
        "hire_budget_plan",
        "hire_gap",
        "namesake_companies",
        "peer_benchmark",
        "quarantine_filings",
        "reband_by_sector_history",
    ],
)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    result = JOBS[name](spark, awkward_dir)
    assert "Broadcast" not in executed_plan(result)
    assert_same_table(result.toArrow(), run_sql(awkward_dir, get_job_sql(JOBS[name])))


def test_salted_join_spreads_hot_key_duplicates(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "32"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    skewed_df = spark.range(60_000, numPartitions=32).select(key)
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "key")
    assert sorted_rows(joined_df) == sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("value")
    )
    assert max(row[1] for row in partition_counts.collect()) < 6_000


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_functions(spark, as_if_large, within):
    rng = random.Random(9)
    rows = [
        (i, rng.choice([1, 1, 1, 2, 3 + i]), rng.choice([1, 1, 2, 50]))
        for i in range(500)
    ]
    df = make_df(spark, rows, "id BIGINT, team BIGINT, amount BIGINT")
    order_by = [F.desc("amount"), "id"]
    actual = with_running_totals(
        df, {"rank": F.lit(1), "total": F.col("amount")}, order_by, within
    )
    window = Window.partitionBy(*within)
    expected = df.select(
        "id",
        F.row_number().over(window.orderBy(*order_by)),
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    assert sorted_rows(actual, "id", "rank", "total", "total_final") == sorted_rows(
        expected
    )


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == "16384"
