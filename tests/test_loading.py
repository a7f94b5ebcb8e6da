"""Test that load jobs write the expected tables, including on reruns and after failures."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from quotawatch.database import ingest_tables, read_tables
from quotawatch.plans import loading, publishing, quality, register, rules
from quotawatch.sources import tables
from quotawatch.sources.store import Store
from quotawatch.statements import get_job_sql, with_common_relations
from tests.support import (
    DEC,
    NOV,
    RETAIL,
    assert_same_table,
    company,
    make_filing,
    run_sql,
    sorted_rows,
    write_inputs,
)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_at_release(monkeypatch, release_number):
    original_publish = Store.publish

    def publish_or_crash(store):
        if store.release + 1 == release_number:
            raise SimulatedCrash
        original_publish(store)

    monkeypatch.setattr(Store, "publish", publish_or_crash)


def assert_holds_all_snapshots(store, data_dir):
    columns = (
        "company_id, snapshot_month, filing_id, total_headcount, saudi_headcount, band"
    )
    expected = run_sql(
        data_dir, with_common_relations(f"SELECT {columns} FROM snapshots")
    )
    assert_same_table(
        store.read(tables.SNAPSHOTS).select(columns.split(", ")).toArrow(), expected
    )


def test_load_stores_full_register_and_logs_violations(
    spark, awkward_dir, store_dir, caplog
):
    with caplog.at_level(logging.INFO, "quotawatch"):
        snapshots = loading.build_database(spark, awkward_dir, store_dir)
    store = Store(spark, store_dir)
    for table in (tables.SECTORS, tables.COMPANIES):
        assert_same_table(
            store.read(table).toArrow(), run_sql(awkward_dir, f"FROM {table.name}")
        )
    violations = run_sql(awkward_dir, get_job_sql(quality.validate_tables))
    assert_same_table(store.read(tables.VIOLATIONS).toArrow(), violations)
    invalid_filings = run_sql(awkward_dir, get_job_sql(quality.quarantine_filings))
    quarantined = store.read(tables.QUARANTINED_FILINGS)
    assert_same_table(quarantined.drop("filed_at", "remark").toArrow(), invalid_filings)
    assert f"stored monthly_snapshots with {snapshots.count()} rows" in caplog.text
    assert "companies: domain:size_cat is violated" in caplog.text


def test_failed_load_preserves_previous_release(
    spark, tmp_path, store_dir, monkeypatch
):
    def write_company_inputs(company_id):
        rows = {
            "companies": [company(company_id)],
            "headcounts": [make_filing(company_id, DEC, 9, 1)],
        }
        return write_inputs(tmp_path / str(company_id), **rows)

    def read_company_ids():
        database = read_tables(Store(spark, store_dir))
        dfs = (database.companies, database.monthly_snapshots)
        return [row.company_id for df in dfs for row in df.collect()]

    loading.build_database(spark, write_company_inputs(1), store_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_release(patch, 2)
        loading.build_database(spark, write_company_inputs(2), store_dir)
    assert read_company_ids() == [1, 1]
    loading.build_database(spark, write_company_inputs(2), store_dir)
    assert read_company_ids() == [2, 2]


def test_reading_uninitialized_store_raises(spark, store_dir):
    with pytest.raises(LookupError, match="load it first"):
        read_tables(Store(spark, store_dir))


def test_ingests_tables_from_untyped_csv(spark, tmp_path):
    files = {
        "headcounts": "filing_id,company_id,snapshot_month,total_headcount,saudi_headcount,"
        "filed_at,x\n1,5,2023-12-01,22,1,2024-01-02 10:00,more\n2,5,2023-11-01,many,1,2023-12-02,",
        "companies": "size_cat,company_id,company_name,city,sector_id\nSmall,5,Firm,Harbour,1",
        "sectors": "sector_id,sector_name,sector_code,yellow_threshold,green_threshold,"
        "high_green_threshold\n1,Paving,P,0.04,0.1,0.18",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    database = ingest_tables(
        *[spark.read.csv(str(tmp_path / name), header=True) for name in files]
    )
    assert sorted_rows(database.monthly_snapshots) == [
        (1, 5, DEC, 22, 1, 0.0455, "Yellow", datetime(2024, 1, 2, 10), 1)
    ]


def test_close_month_overwrites_only_its_partition(
    spark, tmp_path, store_dir, monkeypatch
):
    data_dir = write_inputs(
        tmp_path,
        companies=[company(1), company(2)],
        headcounts=[
            make_filing(1, NOV, 100, 20),
            make_filing(1, DEC, 100, 5, datetime(2024, 1, 4, 23, 59, 59)),
            make_filing(1, DEC, 100, 10, datetime(2024, 1, 5)),
            make_filing(2, DEC, 0, 0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_release(patch, 2)
        loading.close_month(spark, data_dir, store_dir)
    provisional = Store(spark, store_dir)
    assert sorted_rows(provisional.read(tables.SNAPSHOTS), "band") == [
        ("High Green",),
        ("Red",),
    ]

    for _ in range(2):
        summary = loading.close_month(spark, data_dir, store_dir)
        assert sorted_rows(summary) == [
            (NOV, "High Green", 1, 100, 20),
            (DEC, "Green", 1, 100, 10),
        ]
        closed = Store(spark, store_dir)
        assert (
            closed.paths(tables.SNAPSHOTS)[0] == provisional.paths(tables.SNAPSHOTS)[0]
        )
        assert sorted_rows(closed.read(tables.QUARANTINED_FILINGS), "reason") == [
            ("bad_counts",)
        ]


def test_incremental_jobs_keep_register_bands_and_ids_consistent(
    spark, tmp_path, store_dir
):
    def read_stored_snapshots():
        database = read_tables(Store(spark, store_dir))
        assert database.snapshots.count() == database.monthly_snapshots.count()
        return sorted_rows(
            database.snapshots, "snapshot_id", *tables.SNAPSHOTS.key, "band"
        )

    def make_update(update_id, company_row, change_type="upsert"):
        return update_id, *company_row, change_type, datetime(2024, 2, update_id)

    companies = [company(1), company(2), company(3)]
    filings = [
        make_filing(n, month, 100, 12) for n in (1, 2, 3) for month in (NOV, DEC)
    ]
    filings.append(make_filing(4, NOV, 100, 7))
    updates = [make_update(1, company(1, RETAIL)), make_update(2, company(2), "delete")]
    updates.append(make_update(3, company(4)))
    data_dir = write_inputs(
        tmp_path, companies=companies, headcounts=filings, company_updates=updates
    )
    loading.build_database(spark, data_dir, store_dir)
    register.merge_company_updates(spark, data_dir, store_dir)
    expected = [
        (1, 1, NOV, "Red"),
        (2, 1, DEC, "Red"),
        (5, 3, NOV, "Green"),
        (6, 3, DEC, "Green"),
    ]
    expected.append((7, 4, NOV, "Yellow"))
    assert read_stored_snapshots() == expected

    filings += [
        make_filing(5, DEC, 100, 0),
        make_filing(3, DEC, 100, 50, datetime(2024, 3, 1)),
    ]
    new_updates = [make_update(4, company(2, RETAIL))]
    companies.append(company(5))
    write_inputs(
        tmp_path, companies=companies, headcounts=filings, company_updates=new_updates
    )
    expected[3:] = [(6, 3, DEC, "Platinum"), expected[4], (8, 5, DEC, "Red")]
    for job in (loading.upsert_late_filings, loading.close_month):
        job(spark, data_dir, store_dir)
        assert read_stored_snapshots() == expected

    out_dir = tmp_path / "reports"
    published = publishing.publish_reports(spark, store_dir, out_dir)
    counts = dict(sorted_rows(published, "report_id", "row_count"))
    per_band = spark.read.parquet(str(out_dir / "band_distribution")).collect()
    assert (sum(row.num_companies for row in per_band), counts["2a"], counts["5b"]) == (
        3,
        3,
        6,
    )

    register.merge_company_updates(spark, data_dir, store_dir)
    assert read_stored_snapshots() == [
        *expected,
        (9, 2, NOV, "Red"),
        (10, 2, DEC, "Red"),
    ]


def test_upsert_late_filings_is_idempotent(spark, awkward_dir, store_dir):
    assert loading.upsert_late_filings(spark, awkward_dir, store_dir).count()
    merged = Store(spark, store_dir)
    assert_holds_all_snapshots(merged, awkward_dir)
    assert loading.upsert_late_filings(spark, awkward_dir, store_dir).count() == 0
    assert Store(spark, store_dir).paths(tables.SNAPSHOTS) == merged.paths(
        tables.SNAPSHOTS
    )

    unused_dirs = [
        row.folder for row in loading.compact_store(spark, store_dir).collect()
    ]
    compacted = Store(spark, store_dir)
    assert_holds_all_snapshots(compacted, awkward_dir)
    partitions = [Path(path) for path in compacted.paths(tables.SNAPSHOTS)]
    assert len({partition.name for partition in partitions}) == len(partitions)
    assert unused_dirs and not set(unused_dirs) & {
        str(partition.parent) for partition in partitions
    }


@pytest.mark.parametrize("failing_release", [1, 3])
def test_backfill_resumes_after_failure(
    spark, awkward_dir, store_dir, monkeypatch, failing_release
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_release(patch, failing_release)
        loading.backfill(spark, awkward_dir, store_dir, months_per_release=7)
    interrupted = Store(spark, store_dir)
    ledger = interrupted.read(tables.LOAD_LEDGER).toPandas()
    assert len(ledger) == 7 * (failing_release - 1)
    assert interrupted.read(tables.SNAPSHOTS).count() == ledger.snapshots_stored.sum()

    resumed = loading.backfill(spark, awkward_dir, store_dir, months_per_release=24)
    expected = run_sql(awkward_dir, get_job_sql(loading.backfill_with_restart))
    assert_same_table(resumed.toArrow(), expected)
    finished = Store(spark, store_dir)
    assert_holds_all_snapshots(finished, awkward_dir)
    ordered_rows = (
        finished.read(tables.SNAPSHOTS)
        .orderBy("snapshot_month", "company_id")
        .collect()
    )
    assert [row.snapshot_id for row in ordered_rows] == list(
        range(1, len(ordered_rows) + 1)
    )
    assert set(interrupted.paths(tables.SNAPSHOTS)) <= set(
        finished.paths(tables.SNAPSHOTS)
    )
    loading.backfill(spark, awkward_dir, store_dir)
    assert Store(spark, store_dir).release == finished.release


def test_every_filing_is_either_accepted_or_quarantined(spark, awkward_dir, store_dir):
    quality.quarantine_filings(spark, awkward_dir, store_dir)
    store = Store(spark, store_dir)
    quarantined = store.read(tables.QUARANTINED_FILINGS).drop("reason")
    all_filings = store.read(tables.ACCEPTED_FILINGS).union(quarantined)
    assert_same_table(
        all_filings.toArrow(), run_sql(awkward_dir, "SELECT DISTINCT * FROM headcounts")
    )


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path, store_dir):
    # Synthetic lines, deliberately malformed for this test.
    status_by_line = {
        " 007 ,\t2024-02-29,010,3,surplus": "ok",
        " \t": "blank",
        "company_id,snapshot_month": "header",
        "7;2024-01-01;10;3": "short",
        "7,2024-01-01,10,3\n": "bad_number",
        "7,not a date,١٠,3": "bad_number",
        "7,2023-02-29,10,3": "bad_date",
        "7,2024-01-01,10,11": "bad_counts",
    }
    uploads = [(line_no, "a.csv", line) for line_no, line in enumerate(status_by_line)]
    quality.ingest_uploads(
        spark, write_inputs(tmp_path, headcount_uploads=uploads), store_dir
    )
    store = Store(spark, store_dir)
    assert sorted_rows(store.read(tables.UPLOADED_HEADCOUNTS)) == [
        (0, "a.csv", 7, datetime(2024, 2, 1).date(), 10, 3)
    ]
    assert sorted_rows(store.read(tables.QUARANTINED_LINES)) == [
        (*upload, status_by_line[upload[2]]) for upload in uploads[1:]
    ]


def test_merge_company_updates_is_idempotent(spark, awkward_dir, store_dir):
    first = register.merge_company_updates(spark, awkward_dir, store_dir)
    second = register.merge_company_updates(spark, awkward_dir, store_dir)
    assert sorted_rows(second.drop("merge_action")) == sorted_rows(
        first.drop("merge_action")
    )
    assert set(sorted_rows(second, "merge_action")) == {("unchanged",)}
    invalid_updates_sql = """
        SELECT DISTINCT * FROM company_updates
        WHERE company_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')
    """
    quarantined = (
        Store(spark, store_dir).read(tables.QUARANTINED_UPDATES).drop("reason")
    )
    assert_same_table(quarantined.toArrow(), run_sql(awkward_dir, invalid_updates_sql))


def test_restatement_stores_each_snapshot_once(spark, awkward_dir, store_dir):
    for _ in range(2):
        rules.reband_under_revisions(spark, awkward_dir, store_dir)
    restated = Store(spark, store_dir).read(tables.RESTATED_SNAPSHOTS)
    snapshots_sql = "SELECT company_id, snapshot_month, band AS old_band FROM snapshots"
    expected = run_sql(awkward_dir, with_common_relations(snapshots_sql))
    assert_same_table(restated.select(expected.column_names).toArrow(), expected)
    assert (
        restated.where("revision_id IS NULL AND NOT old_band <=> new_band").count() == 0
    )
