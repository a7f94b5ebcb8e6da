"""Byte-level substring deduplication using suffix arrays.

Passages that may duplicate each other are grouped into shards, and each shard's suffixes are
sorted. Equal substrings are then adjacent, and all but the earliest occurrence are removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.llm.census import BLOCK_BYTES
from quotawatch.llm.inputs import join_doc_column, text_or_empty
from quotawatch.llm.passages import (
    PASSAGE_KEY,
    MATCH_RESULT_SCHEMA,
    ByteText,
    Router,
    sort_by_corpus_order,
    num_removed,
    remaining_bytes,
    removed_spans,
    find_repeated_spans,
    build_match_results,
    window_start_mask,
)
from quotawatch.llm.runtime import (
    MEGABYTE,
    required_partitions,
    hash_partition_id,
    stage_to_disk,
    total,
)
from quotawatch.llm.suffix_array import build_suffix_array

SHARD_BYTES = MEGABYTE

_COMPARISON_BATCH_SIZE = 2**14


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte window that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one,
    including overlaps. Windows never cross documents. Adds these columns, replacing any of the same
    name:

    * ``removed_spans``: the maximal removed spans, as ``start`` and ``end`` byte offsets.
    * ``n_bytes`` and ``n_removed``.
    * ``kept_bytes``: the exact remaining bytes, which may begin or end inside a character.
    * ``text``: the remaining text, with partially removed characters kept intact.

    Null text is treated as empty and stays null. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document, and each receives its result.
    Empty input produces empty output.
    """
    # Even when split into single windows, one routing key's distinct windows fill under half a shard.
    stretch = max(1, shard_bytes * 2 // (5 * min_bytes))
    router = Router(ByteText, min_bytes, anchor=(min_bytes + 1) // 2, stretch=stretch)
    detect_repeats = partial(
        _detect_shard_repeats, shard_bytes=max(shard_bytes, 3 * min_bytes)
    )
    spans = find_repeated_spans(docs, router, detect_repeats, block_bytes)
    deduped_text = remaining_bytes(_CharBoundaryAligner).cast("string")
    return join_doc_column(docs, spans, "removed_spans").withColumns(
        {
            "removed_spans": removed_spans(),
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_removed": num_removed(),
            "kept_bytes": remaining_bytes(ByteText),
            "text": F.when(F.col("text").isNotNull(), deduped_text),
        }
    )


def _detect_shard_repeats(
    candidates: DataFrame, router: Router, shard_bytes: int
) -> DataFrame:
    """Shard passages by their routing key, ``home``, and detect repeats within each shard.

    Skewed keys are salted, and their unmatched windows stay unresolved. Each salted partition keeps
    a single copy of every substring, so a skewed key shrinks with each pass.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        shard = sort_by_corpus_order(shard)
        text = ByteText(shard["content"])
        is_repeat = mark_repeated_windows(text.data, text.offsets, router.window)
        return build_match_results(
            shard, text, router.window, is_repeat, shard["parts"].to_numpy() > 1
        )

    size = F.length("content")
    num_shards = required_partitions(total(candidates, size), shard_bytes)
    salt_counts_df = candidates.groupBy("home").agg(
        F.ceil(F.sum(size) * 2 / shard_bytes).alias("parts")
    )
    joined_df = candidates.join(
        stage_to_disk(salt_counts_df.filter("parts > 1")), "home", "left"
    ).fillna(1, ["parts"])
    salt = hash_partition_id(F.col("parts"), *PASSAGE_KEY, F.lit(router.seed))
    sharded_df = joined_df.withColumn(
        "shard", hash_partition_id(num_shards, "home", salt)
    )
    return sharded_df.groupBy("shard").applyInArrow(match_shard, MATCH_RESULT_SCHEMA)


def mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of positions whose ``width``-byte window also starts earlier in any passage."""
    suffixes = build_suffix_array(data)
    suffixes = suffixes[window_start_mask(offsets, width)[suffixes]]
    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    is_group_start = np.ones(len(suffixes), bool)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = windows[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        is_group_start[start : start + _COMPARISON_BATCH_SIZE] = (
            batch[1:] != batch[:-1]
        ).any(axis=1)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes] = True
    is_repeat[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = False
    return is_repeat


class _CharBoundaryAligner(ByteText):
    """Shrinks byte spans to UTF-8 character boundaries, so they cover only whole characters."""

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        return starts, np.maximum(starts, ends)
