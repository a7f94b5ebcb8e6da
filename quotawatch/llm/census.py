"""Find which fingerprints in each block of texts occur more than once in the corpus.

A corpus has nearly as many fingerprints as words, too many to shuffle as individual rows. Each
block therefore pre-aggregates its fingerprints and sends them to their hash buckets in packed
binary messages. Buckets respond only for duplicated fingerprints.

With millions of blocks each writing to millions of buckets, messages would shrink back to a single
fingerprint. Each node's fan-out and fan-in are therefore capped at ``FAN_OUT``. Requests pass
through as many levels of relay nodes as needed, each narrowing the bucket range and merging equal
fingerprints, and responses follow the reverse path. This also bounds skew: a fingerprint that
appears in every document costs a node at most ``FAN_OUT`` records.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.runtime import (
    MEGABYTE,
    required_partitions,
    hash_partition_id,
    configure_arrow_batch_size,
)

BLOCK_BYTES = 4 * MEGABYTE

# Keeps messages at a few hundred bytes. 32 GB of text needs no relay level, and 256 TB needs one.
FAN_OUT = 2**13

_ROW_BYTES = 64

# ``asker`` is the requesting node and ``asked`` the responding node. Records are sorted by slot,
# and ``runs`` holds their run-length encoded bucket ids.
_MESSAGE_SCHEMA = "asker BIGINT, asked BIGINT, runs BINARY, records BINARY"
_RUN_DTYPE = np.dtype([("bucket", "u4"), ("length", "u4")])

# Sorted distinct slots, one record per slot, and the occurrence count of each slot.
_PartialAggregate = tuple[np.ndarray, np.ndarray, np.ndarray]


class FingerprintAggregator(ABC):
    """Defines how to extract fingerprints, merge their records and build each block's output.

    The ``record`` dtype must have ``key`` and ``count`` fields and may have extra ones. A
    fingerprint is identified by its slot: its bucket id plus as many more bits as fit in ``key``.
    """

    record: np.dtype
    schema: str

    @abstractmethod
    def fingerprints(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a block's 64-bit fingerprints, with a record each if there are extra fields."""

    @abstractmethod
    def merge(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Reduce each run of records, sent by different blocks for one slot, to a single record.

        Relays apply partial merges first, which must not change the extra fields of the result.
        """

    @abstractmethod
    def conclude(self, block: pa.Table, duplicates: DuplicateLookup) -> pa.Table:
        """Build a block's output table, conforming to ``schema``."""


class FingerprintPartitioner:
    """Partitions fingerprints into hash buckets and serializes their records into messages."""

    def __init__(self, record_dtype: np.dtype, num_buckets: int):
        self.record = record_dtype
        self._num_buckets = num_buckets
        self.key_bits = min(
            8 * record_dtype["key"].itemsize, 63 - num_buckets.bit_length()
        )

    def slots(self, fingerprints: np.ndarray) -> np.ndarray:
        buckets = (fingerprints >> 32) * self._num_buckets >> 32
        return (buckets << self.key_bits | fingerprints & 2**self.key_bits - 1).view(
            np.int64
        )

    def pack(
        self,
        requesters: np.ndarray,
        asked: np.ndarray,
        slots: np.ndarray,
        records: np.ndarray,
    ) -> pa.Table:
        """Serialize each run of records with the same requester and responder into one message."""
        buckets = slots >> self.key_bits
        run_offsets = arrays.runs(requesters, asked, buckets)
        runs = np.empty(len(run_offsets) - 1, _RUN_DTYPE)
        runs["bucket"], runs["length"] = buckets[run_offsets[:-1]], np.diff(run_offsets)
        requesters = requesters[run_offsets[:-1]]
        asked = asked[run_offsets[:-1]]
        message_offsets = arrays.runs(requesters, asked)
        return pa.table(
            {
                "asker": requesters[message_offsets[:-1]],
                "asked": asked[message_offsets[:-1]],
                "runs": arrays.pack_bytes(runs, message_offsets),
                "records": arrays.pack_bytes(records, run_offsets[message_offsets]),
            }
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize messages into slots and records."""
        runs = arrays.unpack_bytes(messages["runs"])[0].view(_RUN_DTYPE)
        records = arrays.unpack_bytes(messages["records"])[0].view(self.record)
        slots = np.repeat(
            runs["bucket"].astype(np.uint64) << self.key_bits, runs["length"]
        )
        slots |= records["key"]
        return slots.view(np.int64), records

    def reply(
        self,
        questions: pa.Table,
        places: np.ndarray,
        slots: np.ndarray,
        merged_records: np.ndarray,
    ) -> pa.Table:
        """Build responses for the records in ``questions`` at the ascending indices ``places``."""
        offsets = arrays.unpack_bytes(questions["records"])[1] // self.record.itemsize
        counts = np.diff(np.searchsorted(places, offsets))
        endpoints = (
            np.repeat(questions[column].to_numpy(), counts)
            for column in ("asker", "asked")
        )
        return self.pack(*endpoints, slots, merged_records)


class DuplicateLookup:
    """Lookup of merged records for the duplicated fingerprints of one block or relay."""

    def __init__(self, filing: FingerprintPartitioner, responses: pa.Table):
        self.slots, self.records = filing.unpack(responses.sort_by("asked"))
        self._filing = filing

    def places(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's index in ``records``, or -1 if it occurs only once."""
        return arrays.find_sorted_indices(self.slots, self._filing.slots(fingerprints))


def aggregate_fingerprints(
    texts: DataFrame,
    keys: list[str],
    census: FingerprintAggregator,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run an aggregator over the binary ``content`` column of ``texts``, deduplicated by ``keys``.

    The texts are shuffled once and the shuffle output is read twice. Each block is sorted by
    ``keys`` before it is passed to the aggregator.
    """
    row_size = F.max(F.length("content")) + _ROW_BYTES
    key_stats_df = texts.groupBy(*keys).agg(
        row_size.alias("size"), F.count("*").alias("rows")
    )
    total_bytes, has_duplicate_keys = key_stats_df.agg(
        F.sum("size"), F.max("rows") > 1
    ).first()
    num_blocks = required_partitions(total_bytes or 0, block_bytes)
    partitioner = FingerprintPartitioner(census.record, num_blocks)
    sort_keys = [(key, "ascending") for key in keys]
    width = 1
    while width * FAN_OUT < num_blocks:
        width *= FAN_OUT

    def build_block_requests(block: pa.Table) -> pa.Table:
        partial_agg = _deduplicate_fingerprints(
            partitioner, *census.fingerprints(block.sort_by(sort_keys))
        )
        return _build_requests(
            partitioner, block["block"][0].as_py(), width, partial_agg
        )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return census.conclude(
            block.sort_by(sort_keys), DuplicateLookup(partitioner, responses)
        )

    configure_arrow_batch_size(texts.sparkSession)
    deduplicated_df = texts.dropDuplicates(keys) if has_duplicate_keys else texts
    blocks_df = deduplicated_df.withColumn(
        "block", hash_partition_id(num_blocks, *keys)
    ).repartition("block")
    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_block_requests, _MESSAGE_SCHEMA
    )
    responses_df = _answered(requests_df, partitioner, census, width)
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("asker"))
    return cogrouped.applyInArrow(finalize_block, census.schema)


def _answered(
    questions: DataFrame,
    filing: FingerprintPartitioner,
    census: FingerprintAggregator,
    width: int,
) -> DataFrame:
    """Return the responses from nodes that each cover ``width`` buckets.

    At a width of 1 the nodes are the buckets themselves; otherwise they are relays.
    """
    next_width = width // FAN_OUT

    def respond(requests: pa.Table) -> pa.Table:
        return _build_responses(filing, census, requests)

    def forward_requests(requests: pa.Table) -> pa.Table:
        relay_id = requests["asked"][0].as_py()
        return _build_requests(
            filing,
            relay_id,
            next_width,
            _merge_records(census, *filing.unpack(requests)),
        )

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        slots = filing.unpack(requests)[0]
        duplicates = DuplicateLookup(filing, responses)
        lookup_indices = arrays.find_sorted_indices(duplicates.slots, slots)
        matched = np.flatnonzero(lookup_indices >= 0)
        return filing.reply(
            requests,
            matched,
            slots[matched],
            duplicates.records[lookup_indices[matched]],
        )

    if width == 1:
        return questions.groupBy("asked").applyInArrow(respond, _MESSAGE_SCHEMA)
    relays = questions.repartition("asked").groupBy("asked")
    responses_df = _answered(
        relays.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
        filing,
        census,
        next_width,
    )
    return relays.cogroup(responses_df.groupBy("asker")).applyInArrow(
        forward_responses, _MESSAGE_SCHEMA
    )


def _deduplicate_fingerprints(
    filing: FingerprintPartitioner, fingerprints: np.ndarray, records: np.ndarray | None
) -> _PartialAggregate:
    """Count a block's fingerprints by slot, keeping the record of each slot's first occurrence."""
    slots = filing.slots(fingerprints)
    if records is None:
        slots, counts = np.unique(slots, return_counts=True)
        return slots, np.empty(len(slots), filing.record), counts
    slots, first_indices, counts = np.unique(
        slots, return_index=True, return_counts=True
    )
    return slots, records[first_indices], counts


def _merge_records(
    census: FingerprintAggregator, slots: np.ndarray, records: np.ndarray
) -> _PartialAggregate:
    """Group a relay's records by slot, merging the records and summing their counts."""
    slot_order = np.argsort(slots)
    slots = slots[slot_order]
    records = records[slot_order]
    offsets = arrays.runs(slots)
    counts = np.add.reduceat(records["count"], offsets[:-1], dtype=np.int64)
    return slots[offsets[:-1]], census.merge(records, offsets), counts


def _build_requests(
    filing: FingerprintPartitioner,
    node: int,
    width: int,
    partial_agg: _PartialAggregate,
) -> pa.Table:
    """Route each record to one of the ``width`` nodes that cover its bucket range."""
    slots, records, counts = partial_agg
    records["key"] = slots & 2**filing.key_bits - 1
    records["count"] = np.minimum(counts, np.iinfo(filing.record["count"]).max)
    target_nodes = (slots >> filing.key_bits) // width * width + node % width
    return filing.pack(np.broadcast_to(node, len(slots)), target_nodes, slots, records)


def _build_responses(
    filing: FingerprintPartitioner, census: FingerprintAggregator, requests: pa.Table
) -> pa.Table:
    slots, records = filing.unpack(requests)
    key_order = np.argsort(np.ascontiguousarray(records["key"]))
    offsets = arrays.runs(records["key"][key_order])
    sender_counts = np.diff(offsets)
    is_duplicate = (sender_counts > 1) | (records["count"][key_order[offsets[:-1]]] > 1)
    indices = key_order[np.repeat(is_duplicate, sender_counts)]
    offsets = arrays.lengths_to_offsets(sender_counts[is_duplicate])
    request_order = np.argsort(indices)
    merged = census.merge(records[indices], offsets)[
        arrays.offsets_to_parent_indices(offsets)[request_order]
    ]
    return filing.reply(
        requests, indices[request_order], slots[indices[request_order]], merged
    )
