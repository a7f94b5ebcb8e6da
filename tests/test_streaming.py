"""Tests for streaming jobs with incremental input, restarts and mid-batch failures."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotawatch import session as session_module
from quotawatch.database import read_tables
from quotawatch.plans import loading, quality
from quotawatch.sources.inputs import SCHEMAS, read_register
from quotawatch.sources.store import Store
from quotawatch.sources.tables import QUARANTINED_FILINGS, QUARANTINED_LINES
from quotawatch.statements import get_job_sql
from quotawatch.streaming import jobs, runner
from quotawatch.streaming.boards import HireGapBoard
from quotawatch.streaming.monitors import FilingIntake
from quotawatch.streaming.snapshots import ALERT_EVENTS
from tests.support import (
    DEC,
    NOV,
    OCT,
    SEP,
    assert_same_table,
    company,
    make_filing,
    collect_rows,
    run_sql,
    sorted_rows,
    write_inputs,
    write_table,
)

STREAMING_JOBS = [job for name, job in vars(jobs).items() if name.startswith("stream_")]


class Feed:
    """An input directory with two companies that receives filings one file at a time."""

    def __init__(self, base_dir):
        self.data_dir = write_inputs(
            base_dir, companies=[company(1), company(2)], headcounts=None
        )
        self.folder = Path(base_dir) / "headcounts.parquet"
        self.folder.mkdir()

    def deliver(self, *filings):
        """Write filings to a hidden file, then rename it so no job reads a partial file."""
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        write_table(self.folder / f"_{name}", "headcounts", filings)
        (self.folder / f"_{name}").rename(self.folder / name)
        return self.data_dir


@pytest.fixture
def feed(tmp_path):
    return Feed(tmp_path / "data")


def in_march(day):
    return datetime(2024, 3, day)


@pytest.fixture(
    scope="module", params=[loading.build_database, jobs.stream_snapshot_upsert]
)
def loaded_store(request, spark, small_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("loaded"))
    request.param(spark, small_dir, store_dir)
    return store_dir


def test_alerts_reflect_batch_load_while_stream_was_stopped(spark, feed, store_dir):
    data_dir = feed.deliver(
        make_filing(1, NOV, 100, 12),
        make_filing(1, DEC, 100, 7),
        make_filing(2, NOV, 100, 12),
    )
    assert collect_rows(
        jobs.stream_downgrade_alerts(spark, data_dir, store_dir), "company_id"
    ) == [(1,)]
    feed.deliver(make_filing(1, DEC, 100, 12, in_march(1)), make_filing(2, DEC, 100, 0))
    loading.close_month(spark, data_dir, store_dir)
    assert collect_rows(
        jobs.stream_downgrade_alerts(spark, data_dir, store_dir), "company_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "job", [job for job in STREAMING_JOBS if job is not jobs.stream_upload_bands]
)
def test_single_row_batch_has_bounded_write_amplification(spark, feed, store_dir, job):
    def count_written_rows():
        files = Path(store_dir).glob("*/write=*/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    write_table(
        f"{feed.data_dir}/companies.parquet", "companies", map(company, range(300))
    )
    headcounts = [(OCT, 100, 7), (OCT, 100, 7), (NOV, 100, 6)]
    history = [
        make_filing(n, *headcount) for n in range(300) for headcount in headcounts
    ]
    job(spark, feed.deliver(*history), store_dir)
    initial_count = count_written_rows()
    job(spark, feed.deliver(make_filing(7, DEC, 100, 1)), store_dir)
    assert initial_count >= 300 and 1 <= count_written_rows() - initial_count <= 6


def test_backlog_is_split_by_max_batch_bytes(spark, feed, store_dir, monkeypatch):
    for day in (1, 2, 3):
        feed.deliver(make_filing(1, DEC, 10, 1, in_march(day)))
    monkeypatch.setattr(
        runner, "MAX_BATCH_BYTES", (feed.folder / "0.parquet").stat().st_size + 99
    )
    assert (
        jobs.stream_filing_intake(spark, feed.data_dir, store_dir, batches=1).count()
        == 3
    )
    assert Store(spark, store_dir).release == 3


def test_restart_discards_partially_written_batch(spark, feed, store_dir, monkeypatch):
    data_dir = feed.deliver(make_filing(1, DEC, 10, 1))
    job = FilingIntake(Store(spark, store_dir), *read_register(spark, data_dir))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Store, "replace")
        runner.process_available_files(job, data_dir, batches=1)
    assert collect_rows(
        runner.process_available_files(job, data_dir, batches=1), "num_filings"
    ) == [(1,)]


def test_bursts_are_independent_of_batch_boundaries(spark, feed, store_dir):
    rng = random.Random(10)
    filings = [
        make_filing(
            rng.choice([1, 1, 2, 3]),
            DEC,
            9,
            i,
            in_march(1) + timedelta(minutes=minutes),
        )
        for i, minutes in enumerate(rng.choices(range(-1500, 1500, 5), k=400))
    ]
    for _ in range(6):
        feed.deliver(*rng.sample(filings, 110))
    job = jobs.stream_refiling_bursts
    result = job(spark, feed.data_dir, store_dir, batches=6)
    assert_same_table(result.toArrow(), run_sql(feed.data_dir, get_job_sql(job)))


def test_single_file_is_split_into_batches_and_processed_once(
    spark, tmp_path, store_dir
):
    filings = [make_filing(1, DEC, 10, 1, in_march(day)) for day in range(1, 25)]
    data_dir = write_inputs(tmp_path, companies=[company(1)], headcounts=filings)
    for _ in range(2):
        assert jobs.stream_filing_intake(spark, data_dir, store_dir).count() == 24
        assert Store(spark, store_dir).release == 3
    write_table(
        tmp_path / "headcounts.parquet",
        "headcounts",
        [*filings, make_filing(1, NOV, 10, 1)],
    )
    intake_df = jobs.stream_filing_intake(spark, data_dir, store_dir, batches=1)
    assert collect_rows(intake_df, "num_filings") == [(1,)] * 25


def test_alert_is_raised_changed_and_withdrawn(spark, feed, store_dir):
    batches = [
        [make_filing(1, DEC, 100, 7, in_march(2))],
        [make_filing(1, NOV, 100, 12, in_march(2))],
        [
            make_filing(1, NOV, 100, 45, in_march(3)),
            make_filing(1, DEC, 100, 50, in_march(1)),
        ],
        [make_filing(1, DEC, 100, 41, in_march(4))],
    ]
    active_alerts = [
        collect_rows(
            jobs.stream_downgrade_alerts(spark, feed.deliver(*filings), store_dir)
        )
        for filings in batches
    ]
    assert active_alerts == [
        [],
        [(1, DEC, "Green", "Yellow", 1, True)],
        [(1, DEC, "Platinum", "Yellow", 3, True)],
        [],
    ]
    events = sorted_rows(Store(spark, store_dir).read(ALERT_EVENTS), "release", "event")
    # Release 1 contains the register, and each batch publishes one more release.
    assert events == [(3, "raised"), (4, "changed"), (5, "withdrawn")]


def test_late_filing_merges_two_bursts(spark, feed, store_dir):
    def make_filing_at(minutes, saudi):
        return make_filing(1, DEC, 100, saudi, in_march(1) + timedelta(minutes=minutes))

    first_batch = [
        make_filing_at(-40, 5),
        make_filing_at(-30, None),
        make_filing_at(30, 9),
        make_filing_at(31, 7),
    ]
    bursts_df = jobs.stream_refiling_bursts(
        spark, feed.deliver(*first_batch), store_dir
    )
    assert sorted_rows(bursts_df, "num_filings", "min_saudi", "max_saudi") == [
        (2, 5, 5),
        (2, 7, 9),
    ]
    bursts_df = jobs.stream_refiling_bursts(
        spark, feed.deliver(make_filing_at(0, 6), first_batch[0]), store_dir
    )
    assert sorted_rows(bursts_df, "num_filings", "min_saudi", "max_saudi") == [
        (5, 5, 9)
    ]
    bursts_df = jobs.stream_refiling_bursts(
        spark, feed.data_dir, store_dir, gap_minutes=1
    )
    assert sorted_rows(bursts_df, "num_filings", "min_saudi", "max_saudi") == [
        (2, 7, 9)
    ]


def test_only_valid_filing_for_target_month_clears_overdue_status(
    spark, feed, store_dir
):
    def run_overdue_job(*filings):
        data_dir = feed.deliver(*filings) if filings else feed.data_dir
        return sorted_rows(jobs.stream_overdue_filers(spark, data_dir, store_dir))

    assert run_overdue_job() == [(1, None, None), (2, None, None)]
    ignored_filings = [
        make_filing(2, DEC, 0, 0),
        make_filing(2, in_march(1).date(), 5, 1),
    ]
    assert run_overdue_job(make_filing(1, OCT, 5, 1), *ignored_filings) == [
        (1, OCT, 2),
        (2, None, None),
    ]
    assert run_overdue_job(make_filing(1, SEP, 5, 1), make_filing(2, DEC, 5, 1)) == [
        (1, OCT, 2)
    ]
    assert run_overdue_job(make_filing(2, NOV, 5, 1)) == [(1, OCT, 2)]


def test_running_hire_gap_board_tracks_latest_month_per_company(spark, feed, store_dir):
    job = HireGapBoard(Store(spark, store_dir), *read_register(spark, feed.data_dir))
    stream_df = spark.readStream.schema(SCHEMAS["headcounts"]).parquet(str(feed.folder))
    steps = [
        (make_filing(1, NOV, 100, 2), [(1, NOV, "Red", 8)]),
        (make_filing(1, OCT, 100, 50, in_march(1)), [(1, NOV, "Red", 8)]),
        (make_filing(1, NOV, 100, 7, in_march(1)), [(1, NOV, "Yellow", 3)]),
        (make_filing(1, DEC, 100, 10), []),
    ]
    query = runner.start(job, stream_df, every="100 milliseconds")
    try:
        for filing, expected in steps:
            feed.deliver(filing)
            query.processAllAvailable()
            assert collect_rows(job.result()) == expected
    finally:
        query.stop()


def test_state_partitions_scale_with_input_size(spark, feed, store_dir, monkeypatch):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    data_dir = feed.deliver(make_filing(1, DEC, 100, 2))
    num_partitions = spark.sparkContext.defaultParallelism + 3
    input_bytes = (feed.folder / "0.parquet").stat().st_size
    monkeypatch.setattr(
        session_module, "INPUT_BYTES_PER_PARTITION", input_bytes // num_partitions
    )
    jobs.stream_hire_gap_board(session, data_dir, store_dir)
    assert (
        len(list(Path(store_dir).glob("checkpoints/hire_gap_board/state/0/[0-9]*")))
        == num_partitions
    )
    assert session.conf.get(conf_key, None) is None


def test_streaming_jobs_resume_from_full_load(spark, feed, store_dir):
    data_dir = feed.deliver(make_filing(1, DEC, 100, 5), make_filing(2, DEC, 100, 20))
    loading.build_database(spark, data_dir, store_dir)
    feed.deliver(make_filing(1, DEC, 200, 40, in_march(1)))
    trend_df = jobs.stream_monthly_trend(spark, data_dir, store_dir)
    assert collect_rows(trend_df) == [(DEC, 2, 2, 300, 60, 20.0)]
    snapshots_df = read_tables(Store(spark, store_dir)).snapshots
    assert sorted_rows(snapshots_df, "company_name", "saudi_pct", "snapshot_id") == [
        ("Firm 1", 0.2, 1),
        ("Firm 2", 0.2, 2),
    ]


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path, store_dir):
    lines = [
        "1,2024-01-09,10,1",
        "2,2024-01-01,10,1",
        "3,2024-01-01,10,1",
        "1,2024-01-01",
        None,
    ]
    data_dir = write_inputs(
        tmp_path,
        companies=[company(1), company(2, sector_id=None)],
        headcount_uploads=[
            (line_id, "a.csv", line) for line_id, line in enumerate(lines)
        ],
    )
    assert collect_rows(
        jobs.stream_upload_bands(spark, data_dir, store_dir), "line_id"
    ) == [(0,)]
    quarantined_df = Store(spark, store_dir).read(QUARANTINED_LINES).orderBy("line_id")
    assert collect_rows(quarantined_df, "line_text", "status") == list(
        zip(lines[1:], ["unknown_sector", "unknown_company", "short", "blank"])
    )
