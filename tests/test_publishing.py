"""Test published files by reading them back without Spark."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quotawatch import cli
from quotawatch.plans import loading, publishing, reports
from quotawatch.sources.exports import export
from quotawatch.sources.store import Table
from quotawatch.statements import get_job_sql
from tests.support import (
    DEC,
    NOV,
    assert_same_table,
    company,
    make_filing,
    collect_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def loaded_store(spark, awkward_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("loaded"))
    loading.build_database(spark, awkward_dir, store_dir)
    return store_dir


def list_part_files(out_dir, name):
    return sorted(Path(out_dir, name).rglob("part-*"))


def read_published_report(out_dir, name):
    return pa.concat_tables(map(pq.read_table, list_part_files(out_dir, name)))


def test_publishes_all_reports_and_overwrites_on_rerun(
    spark, awkward_dir, loaded_store, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = collect_rows(publishing.publish_reports(spark, loaded_store, tmp_path))
    assert len(counts) == 16
    for _, name, row_count in counts:
        expected = run_sql(awkward_dir, get_job_sql(getattr(reports, name)))
        actual = read_published_report(tmp_path, name).select(expected.column_names)
        assert_same_table(actual, expected)
        assert row_count == expected.num_rows
    gaps = read_published_report(tmp_path, "hire_gap")
    assert len(list_part_files(tmp_path, "hire_gap")) > 1
    assert gaps["hire_gap"].to_pylist() == sorted(
        gaps["hire_gap"].to_pylist(), reverse=True
    )

    publishing.publish_reports(spark, loaded_store, tmp_path, month=date(2030, 1, 1))
    empty_report = read_published_report(tmp_path, "hire_gap")
    assert (empty_report.num_rows, empty_report.column_names) == (0, gaps.column_names)


def test_store_can_be_queried_with_sql(spark, awkward_dir, loaded_store):
    sql = """
        SELECT sector_name, count(*) AS total_observations
        FROM monthly_snapshots JOIN companies USING (company_id) JOIN sectors USING (sector_id)
        GROUP BY sector_name
    """
    actual = publishing.query_store(spark, loaded_store, sql).toArrow()
    expected = run_sql(awkward_dir, get_job_sql(reports.sector_compliance_rate))
    assert_same_table(actual, expected.select(actual.column_names))


def test_rosters_are_standard_csv_and_replace_previous_export(
    spark, tmp_path, store_dir
):
    name = ' Quote " comma, line\nشركة '
    for saudi in (0, 50):
        rows = {
            "companies": [company(1, name=name)],
            "headcounts": [make_filing(1, DEC, 100, saudi)],
        }
        data_dir = write_inputs(tmp_path / str(saudi), **rows)
        publishing.export_band_rosters(spark, data_dir, store_dir)
    [part_file] = list_part_files(store_dir, "band_rosters")
    assert [partition.name for partition in part_file.parents[1].glob("band=*")] == [
        "band=Platinum"
    ]
    assert list(Path(store_dir).glob("_earlier/*/band_rosters/band=Red/part-*"))
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        [row] = csv.DictReader(csv_file)
    assert (row["company_name"], row["saudi_headcount"]) == (name, "50")


def test_histories_are_exported_as_json_lines(spark, tmp_path, store_dir):
    current_dir = write_inputs(
        tmp_path,
        companies=[company(1), company(2, sector_id=99, city=None)],
        headcounts=[
            make_filing(1, DEC, 10, 1),
            make_filing(1, NOV, 10, 0),
            make_filing(2, DEC, 10, 5),
        ],
    )
    for data_dir in (
        write_inputs(tmp_path / "earlier", companies=[company(1), company(3)]),
        current_dir,
    ):
        publishing.export_company_histories(spark, data_dir, store_dir)
    files = list_part_files(store_dir, "company_histories")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    first, second = sorted(documents, key=lambda document: document["company_id"])
    assert [(entry["snapshot_month"], entry["band"]) for entry in first["history"]] == [
        ("2023-11-01", "Red"),
        ("2023-12-01", "Green"),
    ]
    assert (first["latest_band"], second["latest_band"]) == ("Green", None)
    assert (second["city"], second["sector_name"], second["history"]) == (
        None,
        None,
        [],
    )


def test_export_leaves_output_unchanged_on_failure_or_unmanaged_directory(
    spark, tmp_path
):
    table = Table("numbers", "id BIGINT")
    df = spark.range(3)
    export(spark, tmp_path, (table, df))
    (tmp_path / "notes").mkdir()
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        export(spark, tmp_path, (table, df), (Table("notes", "id BIGINT"), df))
    with pytest.raises(PySparkException):
        export(spark, tmp_path, (table, df.coalesce(1).selectExpr("1 div id AS id")))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_cli_passes_typed_options(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    rows = {
        "companies": [company(1), company(2)],
        "headcounts": [make_filing(1, NOV, 9, 0)],
    }
    rows["headcounts"] += [make_filing(2, NOV, 8, 0), make_filing(2, DEC, 99, 0)]
    data_dir = write_inputs(tmp_path, **rows)
    out_dir = str(tmp_path / "saved")
    cli.main(
        [
            "--save",
            out_dir,
            "largest_employers",
            data_dir,
            "--month",
            "2023-11-01",
            "--limit",
            "1",
        ]
    )
    assert pq.read_table(out_dir)["company_id"].to_pylist() == [1]


def test_every_job_has_help(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_all_jobs())
    options = cli.build_parser().parse_args(
        ["trend_as_known", "data", "--days-after", "1", "2"]
    )
    assert options.days_after == [1, 2]
