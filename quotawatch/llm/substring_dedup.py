"""Word-level substring deduplication using suffix automata.

The earliest passages that later ones may duplicate are grouped into reference shards of bounded
size, each with one automaton. An automaton is built once and replicated to every task that has text
to stream through it. Spans whose matching statistics reach the threshold are removed.

The replicas are shuffled between executors. Broadcasting every automaton would route the whole
corpus through the driver and stream each document once per shard.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.census import BLOCK_BYTES
from quotawatch.llm.inputs import join_doc_column
from quotawatch.llm.passages import (
    PASSAGE_KEY,
    MATCH_RESULT_SCHEMA,
    Router,
    WordText,
    sort_by_corpus_order,
    num_removed,
    remaining_bytes,
    removed_spans,
    find_repeated_spans,
    build_match_results,
)
from quotawatch.llm.runtime import (
    MEGABYTE,
    explode_partition_ids,
    required_partitions,
    hash_partition_id,
    stage_to_disk,
    total,
)
from quotawatch.llm.suffix_automaton import Automaton, build_automaton

SHARD_BYTES = MEGABYTE // 2

# Streaming needs far less memory per word than building the automaton does.
_STREAM_FACTOR = 8
_STRETCH_WORDS = 1024
_AUTOMATON_SCHEMA = (
    "shard BIGINT, parts BIGINT, vocabulary ARRAY<BINARY>, automaton ARRAY<BINARY>,"
    f" own_repeats ARRAY<STRUCT<{MATCH_RESULT_SCHEMA}>>"
)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also starts earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a
    document with a smaller ``doc_id``, or at a lower offset in the same one, including overlaps.
    The spans are removed from ``text``, and all whitespace outside them is preserved. Adds two
    columns, replacing any of the same name: ``removed_spans``, the maximal removed spans as
    ``start`` and ``end`` word offsets, and ``n_removed``.

    Null text has no words and stays null. Null ids sort last, and different texts with the same id
    are ordered by hash. Duplicate rows count as one document, and each receives its result. Empty
    input produces empty output.
    """
    router = Router(
        WordText, min_words, anchor=(min_words + 1) // 2, stretch=_STRETCH_WORDS
    )
    detect_repeats = partial(_detect_shard_repeats, shard_bytes=shard_bytes)
    spans = find_repeated_spans(docs, router, detect_repeats, block_bytes)
    deduped_text = remaining_bytes(WordText).cast("string")
    return join_doc_column(docs, spans, "removed_spans").withColumns(
        {
            "removed_spans": removed_spans(),
            "n_removed": num_removed(),
            "text": F.when(F.col("text").isNotNull(), deduped_text),
        }
    )


def _detect_shard_repeats(
    candidates: DataFrame, router: Router, shard_bytes: int
) -> DataFrame:
    """Match each passage against its shard's automaton, splitting large shards into partitions."""

    def build_shard(reference: pa.Table) -> pa.Table:
        return _build_shard_automaton(sort_by_corpus_order(reference), router.window)

    def match_partition(replica: pa.Table, passages: pa.Table) -> pa.Table:
        return _match_passages(replica, passages, router.window)

    size = F.length("content")
    is_reference = F.col("is_reference")
    num_shards = required_partitions(
        total(candidates.filter(is_reference), size), shard_bytes
    )
    sharded_df = candidates.withColumn("shard", hash_partition_id(num_shards, "home"))
    probe_bytes = F.sum(F.when(is_reference, 0).otherwise(size))
    num_partitions = (F.floor(probe_bytes / (_STREAM_FACTOR * shard_bytes)) + 1).alias(
        "parts"
    )
    sharded_df = sharded_df.join(
        stage_to_disk(sharded_df.groupBy("shard").agg(num_partitions)), "shard"
    )

    automata_df = (
        sharded_df.filter(is_reference)
        .groupBy("shard")
        .applyInArrow(build_shard, _AUTOMATON_SCHEMA)
    )
    replicas_df = automata_df.withColumn("part", explode_partition_ids(F.col("parts")))
    probe_df = sharded_df.filter(~is_reference).withColumn(
        "part", hash_partition_id(F.col("parts"), *PASSAGE_KEY)
    )
    cogrouped = replicas_df.groupBy("shard", "part").cogroup(
        probe_df.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(match_partition, MATCH_RESULT_SCHEMA)


def _build_shard_automaton(reference: pa.Table, window: int) -> pa.Table:
    """Build a shard's automaton and record the intra-shard repeats found during construction."""
    text = WordText(reference["content"])
    encoded_words = text.words.spellings().dictionary_encode()
    # Symbol 0 is the passage separator, and symbol 1 is reserved for out-of-vocabulary words.
    symbols = np.insert(encoded_words.indices.to_numpy() + 2, text.offsets[1:], 0)
    automaton, match_lengths = build_automaton(symbols.tolist())
    is_repeat = _matched_windows(match_lengths[symbols > 0], window)
    reference_results = build_match_results(
        reference, text, window, is_repeat, is_open=False
    ).to_struct_array()
    return pa.table(
        {
            "shard": reference["shard"][:1],
            "parts": reference["parts"][:1],
            "vocabulary": _to_single_list_array(encoded_words.dictionary),
            "automaton": [automaton.to_bytes()],
            "own_repeats": _to_single_list_array(
                arrays.combine_chunks(reference_results)
            ),
        }
    )


def _match_passages(replica: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    """Match later passages. Unmatched windows may duplicate each other, so they stay unresolved."""
    text = WordText(passages["content"])
    word_ids = pc.index_in(text.words.spellings(), replica["vocabulary"][0].values)
    automaton = Automaton.from_bytes(replica["automaton"][0].as_py())
    match_lengths = automaton.matching_statistics(
        word_ids.fill_null(-1).to_numpy() + 2, text.offsets
    )
    is_repeat = _matched_windows(match_lengths, window)
    results = build_match_results(passages, text, window, is_repeat, is_open=True)
    if replica["part"][0].as_py() > 0:
        return results
    return pa.concat_tables(
        [results, pa.Table.from_struct_array(replica["own_repeats"][0].values)]
    )


def _matched_windows(match_lengths: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the words that start a fully matched window."""
    return np.roll(match_lengths >= window, 1 - window)


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
