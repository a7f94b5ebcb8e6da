"""Test exact deduplication and the hash index against an in-memory reference."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotawatch.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    documents,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import executed_plan, sorted_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(content).hexdigest())
        for content, ids in groups.items()
        for doc_id in ids
    )


@given(st.lists(st.integers(0, 30), min_size=16, max_size=16), st.integers(1, 200))
def test_only_overfull_buckets_are_split(loads, capacity):
    directory = BucketDirectory().split_overfull(loads, capacity)
    assert max(directory.local_depths) == directory.depth

    def bucket_load(slot, depth):
        prefix = slot >> directory.depth - depth
        return sum(loads[prefix << 4 - depth : prefix + 1 << 4 - depth])

    for slot, local_depth in enumerate(directory.local_depths):
        assert local_depth == 4 or bucket_load(slot, local_depth) <= capacity
        assert local_depth == 0 or bucket_load(slot, local_depth - 1) > capacity


@pytest.mark.parametrize("settings", [{}, {"bucket_bytes": 8_000, "key_bits": 5}])
def test_duplicates_match_brute_force_even_with_hash_collisions(spark, settings):
    rows = generate_corpus_with_duplicates(seed=1) + [
        (n, "Hot Text"[: 8 - n % 2]) for n in range(1000, 1300)
    ]
    rows += [
        (2000, "École İ"),
        (2001, "école İ"),
        (2002, "ÉCOLE İ"),
        (2003, "Z" * 2_000_000),
    ]
    result = find_exact_duplicates(documents(spark, rows), **settings)
    assert sorted_rows(result) == brute_force_dedup(rows)
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))


def test_persisted_index_grows_by_splitting_buckets(spark, tmp_path):
    first_batch = documents(spark, [(n, f"text {n}") for n in range(10)])
    second_batch = documents(spark, [(100 + n, f"TEXT {n}") for n in range(5, 200)])
    small_index = HashIndex(spark, key_bits=7).add(
        first_batch, tmp_path, bucket_bytes=2_000
    )
    large_index = HashIndex.open(spark, small_index.path).add(
        second_batch, tmp_path, bucket_bytes=2_000
    )
    assert small_index.directory.depth == 0 and large_index.directory.depth >= 4
    entries = large_index.entries()
    assert entries.count() == 200 and entries.agg(F.max("link")).first()[0] > 1
    assert entries.where(
        F.col("bucket") != large_index.directory.bucket_of(F.col("key"))
    ).isEmpty()
    queries = documents(spark, [(1, "Text 1"), (2, "Text 7"), (3, "other")])
    assert sorted_rows(large_index.look_up(queries)) == [
        (1, 1, 1),
        (2, 107, 2),
        (3, None, None),
    ]
    assert sorted_rows(small_index.look_up(queries)) == [
        (1, 1, 1),
        (2, 7, 1),
        (3, None, None),
    ]


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (1, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "keep_id")
    assert sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 2, 3, False),
        (1, 3, 2, False),
        (2, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 2, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (2, "a"),
        (3, None),
    ]


def test_dropping_duplicates_adds_one_shuffle_of_the_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(drop_exact_duplicates(documents(spark, [(1, "a"), (2, "A")])))
    assert len(re.findall(r"Exchange hashpartitioning\S*identity", plan)) == 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
