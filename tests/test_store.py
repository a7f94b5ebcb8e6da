"""Tests for store releases, upserts, compaction and file cleanup."""

import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotawatch.session import run_concurrently
from quotawatch.sources import store as store_module
from quotawatch.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from quotawatch.sources.store import Store, Table
from quotawatch.sources.tables import JSON_LINES, SPREADSHEET_CSV
from tests.support import DEC, NOV, executed_plan, make_df, sorted_rows

NUMBERS = Table("numbers", "n BIGINT")
OTHERS = Table("others", "n BIGINT")
VERSIONS = Table(
    "versions",
    "id BIGINT, month DATE, version BIGINT",
    partition_by="month",
    key=("id", "month"),
    order=("version",),
)


def numbers(spark, *values):
    return make_df(spark, [(value,) for value in values], NUMBERS.schema)


def versions(spark, *rows):
    return make_df(spark, rows, VERSIONS.schema)


def test_writes_are_published_atomically(spark, store_dir):
    writer = Store(spark, store_dir)
    writer.replace(NUMBERS, numbers(spark, 1))
    writer.replace(OTHERS, numbers(spark, 2))
    assert sorted_rows(writer.read(NUMBERS)) == [(1,)]
    assert NUMBERS not in Store(spark, store_dir)
    writer.publish()
    reader = Store(spark, store_dir)
    assert (sorted_rows(reader.read(NUMBERS)), sorted_rows(reader.read(OTHERS))) == (
        [(1,)],
        [(2,)],
    )


def test_reader_has_snapshot_isolation_when_table_is_overwritten_from_itself(
    spark, store_dir
):
    writer = Store(spark, store_dir)
    writer.replace(NUMBERS, numbers(spark, 1))
    writer.publish()
    reader = Store(spark, store_dir)
    writer.replace(NUMBERS, writer.read(NUMBERS).selectExpr("n + 1 AS n"))
    writer.publish()
    assert sorted_rows(reader.read(NUMBERS)) == [(1,)]
    assert sorted_rows(Store(spark, store_dir).read(NUMBERS)) == [(2,)]


def test_second_concurrent_writer_fails_to_publish(spark, store_dir):
    first_writer = Store(spark, store_dir)
    second_writer = Store(spark, store_dir)
    first_writer.replace(NUMBERS, numbers(spark, 1))
    second_writer.replace(NUMBERS, numbers(spark, 2))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert sorted_rows(Store(spark, store_dir).read(NUMBERS)) == [(1,)]


def test_empty_table_preserves_schema(spark):
    store = Store(spark)
    expected = versions(spark).dtypes
    assert store.read(VERSIONS).dtypes == expected
    store.replace(VERSIONS, versions(spark))
    assert VERSIONS in store
    assert (store.read(VERSIONS).dtypes, store.read(VERSIONS).count()) == (expected, 0)


def test_partition_overwrite_preserves_other_partitions(spark):
    store = Store(spark)
    store.replace(VERSIONS, versions(spark, (1, NOV, 1), (1, DEC, 1), (2, DEC, 1)))
    november_path = store.paths(VERSIONS)[0]
    store.replace(VERSIONS, versions(spark, (3, DEC, 0)), [str(DEC)])
    assert sorted_rows(store.read(VERSIONS)) == [(1, NOV, 1), (3, DEC, 0)]
    store.replace(VERSIONS, versions(spark), [str(DEC)])
    assert store.paths(VERSIONS) == [november_path]


def test_upsert_keeps_highest_version_before_and_after_compaction(spark):
    store = Store(spark)
    ancient_date = date(1500, 3, 1)
    store.replace(
        VERSIONS, versions(spark, (1, DEC, 5), (2, DEC, 5), (1, ancient_date, 5))
    )
    store.upsert(VERSIONS, versions(spark, (1, DEC, 6), (2, DEC, 4), (3, DEC, 1)))
    expected = [(1, ancient_date, 5), (1, DEC, 6), (2, DEC, 5), (3, DEC, 1)]
    assert sorted_rows(store.read(VERSIONS)) == expected
    assert sorted_rows(store.read(VERSIONS, keys=versions(spark, (1, DEC, 0)))) == [
        (1, DEC, 6)
    ]
    store.compact(VERSIONS)
    assert sorted_rows(store.read(VERSIONS)) == expected
    assert "Exchange" not in executed_plan(store.read(VERSIONS))


def test_long_run_compacts_and_deletes_only_its_own_files(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    monkeypatch.setattr(store_module, "GRACE_SECONDS", 0)
    earlier_run = Store(spark, store_dir)
    earlier_run.replace(VERSIONS, versions(spark, (0, DEC, 0)))
    earlier_run.publish()

    store = Store(spark, store_dir)
    for version in range(1, 10):
        store.upsert(VERSIONS, versions(spark, (version % 2 + 1, DEC, version)))
        store.publish()
        assert len(store.paths(VERSIONS)) < 3
    assert sorted_rows(store.read(VERSIONS)) == [(0, DEC, 0), (1, DEC, 8), (2, DEC, 9)]
    assert sorted_rows(earlier_run.read(VERSIONS)) == [(0, DEC, 0)]
    assert len(list(Path(store_dir, VERSIONS.name).iterdir())) == 3


def test_append_compaction_skips_large_layer_and_retains_files_for_readers(
    spark, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    store = Store(spark)
    store.replace(NUMBERS, spark.range(100_000).toDF("n"))
    [large_layer] = store.paths(NUMBERS)
    readers = []
    for _ in range(12):
        store.append(NUMBERS, numbers(spark, -1))
        store.publish()
        readers.append(Store(spark, store.root.path))
        assert store.paths(NUMBERS)[0] == large_layer and len(store.paths(NUMBERS)) == 2
    assert [reader.release for reader in readers] == list(range(1, 13))
    assert [readers[n].read(NUMBERS).count() for n in (0, -1)] == [100_001, 100_012]


# Synthetic strings that exercise quoting, escaping and encoding edge cases.
SPECIAL_TOKENS = [
    '"',
    "\\",
    ",",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "'",
    "﻿",
    " ",
    "\0",
    "null",
    "ع",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(SPECIAL_TOKENS), max_size=5).map("".join)
)


@pytest.mark.parametrize(
    "file_format", [SPREADSHEET_CSV, JSON_LINES], ids=["csv", "json"]
)
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=100, max_size=100))
def test_arbitrary_text_round_trips(spark, file_format, texts):
    pairs = [
        first + second
        for first in ["", *SPECIAL_TOKENS]
        for second in ["", *SPECIAL_TOKENS]
    ]
    rows = [(i, text, text) for i, text in enumerate([None, *pairs, *texts])]
    table = Table(
        "texts", "n BIGINT, middle STRING, last STRING", file_format=file_format
    )
    store = Store(spark)
    store.replace(table, make_df(spark, rows, table.schema))
    assert sorted_rows(store.read(table)) == rows


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_dir("yarn"))


def test_local_session_reuses_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = session_without_checkpoint_dir("local[2]")
    assert Path(get_checkpoint_dir(session)).parent == tmp_path
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
