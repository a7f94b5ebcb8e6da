"""Test that reading a table tunes the shuffle partition count to its size."""

import pytest

from quotawatch.llm.inputs import read_table
from quotawatch.session import INPUT_BYTES_PER_PARTITION, SHUFFLE_PARTITIONS_KEY
from quotawatch.sources.files import Location


@pytest.mark.parametrize(("chosen", "expected"), [(None, 5000), (7, 7)])
def test_shuffle_partitions_scale_with_largest_table_unless_configured(
    spark, small_dir, monkeypatch, capsys, chosen, expected
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    if chosen:
        session.conf.set(SHUFFLE_PARTITIONS_KEY, chosen)
    sizes = iter([5000 * INPUT_BYTES_PER_PARTITION, 1])
    monkeypatch.setattr(Location, "size", lambda _: next(sizes))
    docs = read_table(session, small_dir, "documents")
    read_table(session, small_dir, "pages")
    docs.groupBy("source").count().explain()
    assert f", {expected}), ENSURE_REQUIREMENTS" in capsys.readouterr().out
