"""Test the jobs' shuffle counts and per-task data volume."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotawatch import session
from quotawatch.models import forecast
from quotawatch.operators import sieve, skew
from quotawatch.operators.filings import repartition_by_company
from quotawatch.plans import modelling, publishing, reports
from quotawatch.sources.inputs import read_input
from quotawatch.sources.scratch import materialize
from quotawatch.sources.store import Store
from quotawatch.sources.tables import QUARANTINED_FILINGS, SNAPSHOTS
from quotawatch.streaming import jobs
from quotawatch.streaming.monitors import FilingIntake
from tests.support import (
    DEC,
    NOV,
    OCT,
    SEP,
    company,
    make_filing,
    sorted_rows,
    write_inputs,
)

COMPANY_IDS = range(1_000)
SAUDI_STAFF = {SEP: 12, OCT: 12, NOV: 7, DEC: 7}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("footprint") / "50% of filings",
        companies=[company(n) for n in range(10 * len(COMPANY_IDS))],
        headcounts=[
            make_filing(n, month, 100, saudi)
            for n in [*COMPANY_IDS, -1]
            for month, saudi in SAUDI_STAFF.items()
        ],
    )


@pytest.fixture
def steps(configure, monkeypatch):
    """Return a function listing the output columns of each plan node of a given type.

    Physical plans are recorded for every write. The broadcast threshold simulates large tables:
    sectors can be broadcast, but companies and filings cannot.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan_nodes = []

    def record_plan_nodes(node):
        plan_nodes.append((node.nodeName(), set(node.schema().fieldNames())))
        for index in range(node.children().size()):
            record_plan_nodes(node.children().apply(index))

    def patch_writer_method(method_name):
        def wrapper(
            writer,
            *args,
            original_method=getattr(DataFrameWriter, method_name),
            **options,
        ):
            record_plan_nodes(writer._df._jdf.queryExecution().executedPlan())
            return original_method(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method_name, wrapper)

    for method_name in ("save", "parquet"):
        patch_writer_method(method_name)
    return lambda node_type: [
        columns for name, columns in plan_nodes if name == node_type
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 5_000), (1_000, 600)])
def test_key_filter_loses_no_rows_at_any_bitmap_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(5_000)
    keys_df = spark.range(0, 5_000, 10).select(F.col("id").cast("int"))
    candidates, non_matches = map(
        sorted_rows, sieve.split_by_key_filter(df, keys_df, ["id"])
    )
    assert len(candidates) <= most and sorted(candidates + non_matches) == sorted_rows(
        df
    )
    assert sorted_rows(sieve.filter_by_keys(df, keys_df, ["id"])) == sorted_rows(
        keys_df
    )


def test_alerts_do_not_explode_batch_snapshots(spark, data_dir, steps):
    alerts = jobs.stream_downgrade_alerts(spark, data_dir, batches=1)
    assert sorted_rows(alerts, "company_id", "snapshot_month") == [
        (n, NOV) for n in COMPANY_IDS
    ]
    assert not steps("Generate")


@pytest.fixture
def worth_many_tasks(data_dir, monkeypatch):
    input_bytes = Path(data_dir, "headcounts.parquet").stat().st_size
    monkeypatch.setattr(session, "SORTED_BYTES_PER_TASK", input_bytes // 100)


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_monthly_change_sort_partitions_scale_with_input_size(
    spark, data_dir, worth_many_tasks
):
    changes = reports.company_mom_change(spark, data_dir)
    assert max_partition_rows(changes) <= 200
    actual = [
        (row.company_name, row.snapshot_month, row.mom_change_pp)
        for row in changes.collect()
    ]
    expected_changes = list(zip(SAUDI_STAFF, [None, 0, -5, 0]))
    assert actual == sorted(
        (f"Firm {n}", *change) for n in COMPANY_IDS for change in expected_changes
    )


def test_forecast_sorts_histories_once_in_small_partitions(
    spark, data_dir, worth_many_tasks, steps, monkeypatch
):
    file_row_counts = []

    def materialize_and_measure(df):
        materialized_df = materialize(df)
        file_row_counts.extend(
            row["count"]
            for row in materialized_df.groupBy(F.input_file_name()).count().collect()
        )
        return materialized_df

    monkeypatch.setattr(forecast, "materialize", materialize_and_measure)
    assert modelling.forecast_company_share(spark, data_dir).count() == 3 * len(
        COMPANY_IDS
    )
    assert sum("pct" in columns for columns in steps("Sort")) == 1
    assert max(file_row_counts) <= 50


def test_snapshot_upsert_assigns_ids_and_writes_with_one_shuffle(
    spark, data_dir, store_dir, steps
):
    jobs.stream_snapshot_upsert(spark, data_dir, store_dir, batches=1)
    snapshots_df = Store(spark, store_dir).read(SNAPSHOTS)
    keys = [(month, n) for month in SAUDI_STAFF for n in COMPANY_IDS]
    expected = [(snapshot_id, *key) for snapshot_id, key in enumerate(keys, 1)]
    assert (
        sorted_rows(snapshots_df, "snapshot_id", "snapshot_month", "company_id")
        == expected
    )
    assert sum("band" in columns for columns in steps("Exchange")) == 1


def count_raw_filing_shuffles(steps):
    raw_exchanges = [
        columns for columns in steps("Exchange") if not columns & {"band", "reason"}
    ]
    return sum("filed_at" in columns for columns in raw_exchanges)


def test_batch_band_assignment_and_validation_share_one_shuffle(spark, data_dir, steps):
    trend = jobs.stream_monthly_trend(spark, data_dir, batches=1)
    totals = [(month, saudi * len(COMPANY_IDS)) for month, saudi in SAUDI_STAFF.items()]
    assert sorted_rows(trend, "snapshot_month", "saudi_workers") == totals
    assert count_raw_filing_shuffles(steps) == 1


def test_hot_key_filings_are_deduplicated_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    filings = [
        *(make_filing(1, DEC, 30, saudi) for saudi in range(50)),
        make_filing(2, DEC, 30, 5),
    ]
    headcounts = read_input(
        spark, write_inputs(tmp_path, headcounts=filings), "headcounts"
    )
    repartitioned_df = repartition_by_company(
        headcounts, skew.find_hot_keys(headcounts, "company_id")
    )
    assert sorted_rows(repartitioned_df, "company_id", "saudi_headcount") == [
        (1, 30),
        (2, 5),
    ]


def test_intake_reads_small_partitions_without_hash_aggregating_filings(
    spark, data_dir, steps, monkeypatch
):
    partition_counts = []
    original_absorb = FilingIntake.absorb

    def count_partitions_and_absorb(job, batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        original_absorb(job, batch_df)

    monkeypatch.setattr(FilingIntake, "absorb", count_partitions_and_absorb)
    monkeypatch.setattr(session, "READ_BYTES_PER_TASK", 500)
    intake = jobs.stream_filing_intake(spark, data_dir, batches=1)
    assert (
        sorted_rows(intake, "num_valid", "num_rejected") == [(len(COMPANY_IDS), 1)] * 4
    )
    assert partition_counts[0] >= 16
    assert not any("filing_id" in columns for columns in steps("HashAggregate"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_report_pack_shuffles_raw_filings_once(spark, data_dir, store_dir, steps):
    report_pack = publishing.run_report_pack(spark, data_dir, store_dir)
    assert dict(sorted_rows(report_pack, "report_id", "row_count"))["5b"] == 4 * len(
        COMPANY_IDS
    )
    quarantined = Store(spark, store_dir).read(QUARANTINED_FILINGS)
    assert (
        sorted_rows(quarantined, "company_id", "reason")
        == [(-1, "unknown_company")] * 4
    )
    assert count_raw_filing_shuffles(steps) == 1
