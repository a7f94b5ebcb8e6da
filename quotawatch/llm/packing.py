"""Pack documents into training sequences using best-two-fit bin packing.

``tokenize_and_split`` splits documents into tokenized pieces, ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the token ids of each sequence. The
algorithm is from Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.inputs import unique_column_name, text_or_empty
from quotawatch.llm.runtime import (
    MEGABYTE,
    required_partitions,
    hash_partition_id,
    stage_to_disk,
    configure_arrow_batch_size,
)
from quotawatch.llm.tokens import WordwiseEncoder

SHARD_PIECES = 200_000

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_SCHEMA = "row BIGINT, sequence_id BIGINT, offset BIGINT"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with ids encoded as little-endian 32-bit integers.
    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields just
    ``end_id``. Each row is a separate document, even if its id is null or duplicated, and other
    columns are ignored. Special token strings are encoded as special tokens unless
    ``special_as_text`` is set.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(broadcast_tokenizer.value, special_as_text)
        for batch in batches:
            for rows in arrays.iter_batch_slices(
                arrays.unpack_bytes(batch["text"])[1], 4 * MEGABYTE
            ):
                token_ids, offsets = encoder.encode(batch["text"][rows])
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths - 1) // capacity + 1
    doc_indices = arrays.offsets_to_parent_indices(
        arrays.lengths_to_offsets(piece_counts)
    )
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.where(
        piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
    )
    offsets = arrays.lengths_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - arrays.lengths_to_offsets(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "ids": arrays.pack_bytes(token_ids, offsets),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` based on ``length``, replacing any such existing columns.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, each packed independently.
    The packer receives only their lengths; its placements are then joined back to the pieces.
    Duplicate rows are placed separately. Rows whose length is null or outside 1 to ``capacity`` get
    null placements. Empty input produces empty output.
    """
    row_id_col = unique_column_name(pieces, "row")
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = stage_to_disk(
        input_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    num_shards = required_partitions(indexed_df.count(), shard_pieces)

    def compute_placements(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, num_shards)

    lengths_df = indexed_df.filter(F.col("length").between(1, capacity)).select(
        hash_partition_id(num_shards, row_id_col).alias("shard"),
        F.col(row_id_col).alias("row"),
        "length",
    )
    placements_df = (
        lengths_df.groupBy("shard")
        .applyInArrow(compute_placements, _PLACEMENT_SCHEMA)
        .withColumnRenamed("row", row_id_col)
    )
    return indexed_df.join(placements_df, row_id_col, "left").drop(row_id_col)


def _pack_shard(shard: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    counts = np.bincount(shard["length"].to_numpy(), minlength=capacity + 1)
    bins = [
        lengths for lengths, num_bins in best_two_fit(counts) for _ in range(num_bins)
    ]
    piece_lengths = np.concatenate(bins)
    bin_offsets = arrays.lengths_to_offsets([len(lengths) for lengths in bins])
    bin_indices = arrays.offsets_to_parent_indices(bin_offsets)
    positions = arrays.lengths_to_offsets(piece_lengths)[:-1]
    length_order = np.argsort(piece_lengths, kind="stable")
    return pa.table(
        {
            "row": shard.sort_by([("length", "ascending"), ("row", "ascending")])[
                "row"
            ],
            "sequence_id": bin_indices[length_order] * num_shards
            + shard["shard"][0].as_py(),
            "offset": (positions - positions[bin_offsets[bin_indices]])[length_order],
        }
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack ``counts[n]`` items of each size n into bins of capacity ``len(counts) - 1``.

    Each bin is filled greedily with the largest item that fits. Its smallest item is then replaced
    by the best-fitting pair of unpacked items if that leaves less free space. Yields each bin's
    item sizes and the number of consecutive identical bins.
    """
    remaining = counts.copy()
    while remaining.any():
        sizes, free_space = [], len(counts) - 1
        while len(candidate_sizes := np.flatnonzero(remaining[: free_space + 1])):
            size = int(candidate_sizes[-1])
            num_packed = min(int(remaining[size]), free_space // size)
            sizes += [size] * num_packed
            remaining[size] -= num_packed
            free_space -= size * num_packed
        if (
            free_space
            and len(sizes) > 1
            and sum(pair := _best_pair(remaining, free_space + sizes[-1])) > sizes[-1]
        ):
            remaining[sizes.pop()] += 1
            np.subtract.at(remaining, pair, 1)
            sizes += pair
        unique_sizes, counts_per_bin = np.unique(sizes, return_counts=True)
        num_repeats = int((remaining[unique_sizes] // counts_per_bin).min())
        remaining[unique_sizes] -= num_repeats * counts_per_bin
        yield sizes, num_repeats + 1


def _best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the unpacked pair that best fills ``free_space``, preferring similar sizes on ties."""
    sizes = np.flatnonzero(remaining[:free_space])
    smaller = sizes[2 * sizes <= free_space]
    larger = sizes[np.searchsorted(sizes, free_space - smaller, side="right") - 1]
    candidates = np.flatnonzero((larger > smaller) | (remaining[smaller] > 1))[::-1]
    if not len(candidates):
        return []
    best = candidates[np.argmax((smaller + larger)[candidates])]
    return [int(larger[best]), int(smaller[best])]


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id, length, doc_ids, offsets, ids``.

    Pieces with a null ``sequence_id`` are dropped.
    """
    packed_df = packed_df.filter(F.col("sequence_id").isNotNull())
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.offset").alias("offsets"),
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
