"""Test distributed fingerprint aggregation against local counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotawatch.llm import arrays, census
from quotawatch.llm.jaccard_join import JaccardJoin
from quotawatch.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import documents, generate_corpus_with_duplicates, table
from tests.support import sorted_rows


def make_repeat_counter():
    """Return an aggregator that counts the fingerprints packed in the content column.

    The class is defined locally so that it is pickled by value and shipped to executors.
    """

    class RepeatCounter(census.FingerprintAggregator):
        record = np.dtype([("key", "u8"), ("count", "u4")])
        schema = "doc BIGINT, counts ARRAY<BIGINT>"

        def fingerprints(self, block):
            return arrays.unpack_bytes(block["content"])[0].view(np.uint64), None

        def merge(self, records, offsets):
            merged = records[offsets[:-1]]
            merged["count"] = np.add.reduceat(records["count"], offsets[:-1])
            return merged

        def conclude(self, block, responses):
            indices = responses.places(self.fingerprints(block)[0])
            counts = np.append(responses.records["count"].astype(np.int64), 1)[indices]
            offsets = arrays.unpack_bytes(block["content"])[1] // 8
            return pa.table(
                {"doc": block["doc"], "counts": arrays.pack_lists(counts, offsets)}
            )

    return RepeatCounter()


@pytest.fixture(scope="module")
def fingerprints():
    """Return per-document fingerprints: one common to all, some shared and some unique.

    The first document is empty.
    """
    rng = random.Random(1)
    common, *shared = [rng.randbytes(8) for _ in range(500)]
    unique_by_doc = [
        [rng.randbytes(8) for _ in range(rng.randint(0, 9))] for _ in range(300)
    ]
    return [
        [],
        *([common, *rng.choices(shared, k=4), *unique] for unique in unique_by_doc),
    ]


def run_census(spark, fingerprints):
    docs = table(
        spark, enumerate(map(b"".join, fingerprints)), "doc BIGINT, content BINARY"
    )
    return census.aggregate_fingerprints(
        docs, ["doc"], make_repeat_counter(), block_bytes=1_000
    )


@pytest.mark.parametrize("fan_out", [4, 10, census.FAN_OUT])
def test_counts_are_exact_for_any_fan_out(spark, monkeypatch, fingerprints, fan_out):
    monkeypatch.setattr(census, "FAN_OUT", fan_out)
    counts = Counter(key for keys in fingerprints for key in keys)
    expected = [
        (doc, [counts[key] for key in keys]) for doc, keys in enumerate(fingerprints)
    ]
    assert sorted_rows(run_census(spark, fingerprints)) == expected


def test_peers_per_node_do_not_exceed_fan_out(spark, monkeypatch, fingerprints):
    hops, original_answered = [], census._answered

    def record_hop(requests, *args):
        hops.append(requests)
        return original_answered(requests, *args)

    monkeypatch.setattr(census, "FAN_OUT", 4)
    monkeypatch.setattr(census, "_answered", record_hop)
    run_census(spark, fingerprints)
    assert len(hops) == 3
    for requests in hops:
        for endpoint in ("asker", "asked"):
            assert (
                requests.groupBy(endpoint).count().agg(F.max("count")).first()[0] <= 4
            )


@pytest.mark.parametrize(
    "operator",
    [
        JaccardJoin(block_bytes=5_000).components,
        lambda docs: remove_repeated_words(docs, block_bytes=5_000),
    ],
)
def test_multi_hop_routing_does_not_change_results(spark, monkeypatch, operator):
    docs = documents(spark, generate_corpus_with_duplicates(seed=7))
    expected = sorted_rows(operator(docs))
    monkeypatch.setattr(census, "FAN_OUT", 6)
    assert sorted_rows(operator(docs)) == expected
