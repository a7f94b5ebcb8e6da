"""Co-locate potentially duplicate passages in the same shard.

A corpus-wide index does not fit in one task, and comparing all pairs of shards is quadratic in
corpus size. Instead, each window of symbols is assigned an anchor: its minimizer, the substring with
the smallest hash. Equal windows have equal anchors, so a window whose anchor occurs once is unique.
The others are routed by their anchor's ``home``, the earliest text segment containing that anchor.
Adjacent windows usually share a home and are shuffled together as one passage.

Hashes are used only for routing. A ``RepeatDetector`` compares the actual symbols to decide whether
a window is a duplicate. Unresolved windows are routed again, using the whole window as the anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.census import (
    DuplicateLookup,
    FingerprintAggregator,
    aggregate_fingerprints,
)
from quotawatch.llm.inputs import DOC_KEY, identity, text_or_empty
from quotawatch.llm.runtime import stage_to_disk
from quotawatch.sources.scratch import materialize_result

PASSAGE_KEY = [*DOC_KEY, "start"]

_PASSAGE_KEY_SCHEMA = "doc BIGINT, variant BIGINT, start BIGINT"

# A span of symbols that duplicates earlier text or, if content is not null, is still unresolved.
MATCH_RESULT_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, end BIGINT, content BINARY"

_WINDOWS_PER_STEP = 2**15

RepeatDetector = Callable[[DataFrame, "Router"], DataFrame]


class ByteText:
    """A batch of texts with one symbol per byte. ``offsets`` is measured in symbols."""

    def __init__(self, contents: arrays.ArrowColumn):
        self.data, self.offsets = arrays.unpack_bytes(contents)

    def coded(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ids and a lookup table of hashes indexed by id."""
        return self.data, arrays.mix_hash64(np.arange(256), seed)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordText:
    """A batch of texts with one symbol per word. Has the same interface as ``ByteText``."""

    def __init__(self, contents: arrays.ArrowColumn):
        self.words = arrays.split_words(*arrays.unpack_bytes(contents))
        self.data, self.offsets = self.words.data, self.words.offsets

    def coded(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        return self.words.coded(seed)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.begins[starts], self.words.ends[ends - 1]


Text = ByteText | WordText


@dataclass(frozen=True)
class Router(FingerprintAggregator):
    """Extracts passages whose anchors occur more than once.

    ``window`` and ``anchor`` are lengths in symbols, and ``stretch`` is the number of windows per
    segment. A passage located in its own home segment is flagged ``is_reference``: every other
    passage routed there occurs later in the corpus.
    """

    unit: type[Text]
    window: int
    anchor: int
    stretch: int
    seed: int = 0

    record = np.dtype(
        [
            ("key", "u8"),
            ("variant", "i8"),
            ("doc", "i8"),
            ("stretch", "u4"),
            ("count", "u1"),
        ]
    )
    schema = f"{MATCH_RESULT_SCHEMA}, home BIGINT, is_reference BOOLEAN"

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window <= _WINDOWS_PER_STEP:
            raise ValueError(
                f"a window must have from 1 to {_WINDOWS_PER_STEP} symbols"
            )

    def fingerprints(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        text = self.unit(block["content"])
        anchors, rows, starts, _ = self._runs(text)
        return anchors, self._stretches(block, text, rows, starts)

    def merge(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sort_keys = [
            records["stretch"],
            records["variant"],
            records["doc"],
            arrays.offsets_to_parent_indices(offsets),
        ]
        return records[np.lexsort(sort_keys)[offsets[:-1]]]

    def conclude(self, block: pa.Table, duplicates: DuplicateLookup) -> pa.Table:
        text = self.unit(block["content"])
        anchors, *runs = self._runs(text)
        match_indices = duplicates.places(anchors)
        rows, starts, ends = (values[match_indices >= 0] for values in runs)
        home_ids = _stretch_ids(duplicates.records)[match_indices[match_indices >= 0]]
        segment_ids = _stretch_ids(self._stretches(block, text, rows, starts))
        num_skipped = starts - arrays.lengths_to_offsets(ends - starts)[:-1]
        bounds = arrays.runs(rows, num_skipped, home_ids, segment_ids)
        first_runs = bounds[:-1]
        ends = ends[bounds[1:] - 1] + self.window - 1
        return (
            _build_span_table(
                block,
                text,
                rows[first_runs],
                starts[first_runs],
                ends,
                np.ones(len(ends), bool),
            )
            .append_column("home", pa.array(home_ids[first_runs]))
            .append_column(
                "is_reference", pa.array((home_ids == segment_ids)[first_runs])
            )
        )

    def _runs(self, text: Text) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, row and range of starts for each run of windows sharing an anchor."""
        symbols, hashes = text.coded(self.seed)
        num_windows = max(len(symbols) - self.window + 1, 0)
        start_limits = np.maximum(text.offsets[1:] - self.window + 1, text.offsets[:-1])
        is_run_start = np.zeros(len(symbols) + 1, bool)
        is_run_start[text.offsets] = is_run_start[start_limits] = True
        positions = np.arange(2**16, dtype=np.uint32)
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
            chunk_hashes = hashes.take(
                symbols[chunk_start : chunk_start + _WINDOWS_PER_STEP + self.window]
            )
            ngram_hashes = arrays.rolling_hashes(chunk_hashes, self.anchor)
            # Break ties by leftmost position so that two equal windows never share a run.
            ranks = (ngram_hashes >> 48).astype(np.uint32) << 16 | positions[
                : len(ngram_hashes)
            ]
            min_ranks = arrays.rolling_min(ranks, self.window - self.anchor + 1)
            is_run_start[chunk_start + 1 : chunk_start + len(min_ranks)] |= (
                min_ranks[1:] != min_ranks[:-1]
            )
            min_ranks = min_ranks[:_WINDOWS_PER_STEP]
            anchors.append(
                ngram_hashes[
                    min_ranks[is_run_start[chunk_start : chunk_start + len(min_ranks)]]
                    & 0xFFFF
                ]
            )
        bounds = np.append(np.flatnonzero(is_run_start[:num_windows]), num_windows)
        rows = np.searchsorted(text.offsets, bounds[:-1], side="right") - 1
        runs = arrays.mix_hash64(np.concatenate(anchors)), rows, bounds[:-1], bounds[1:]
        within_text = bounds[:-1] < start_limits[rows]
        return tuple(values[within_text] for values in runs)

    def _stretches(
        self, block: pa.Table, text: Text, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        records = np.zeros(len(rows), self.record)
        for name in DOC_KEY:
            records[name] = block[name].to_numpy()[rows]
        records["stretch"] = (
            starts + _document_offsets(block, text)[rows]
        ) // self.stretch
        return records


def _stretch_ids(records: np.ndarray) -> np.ndarray:
    doc_hashes = arrays.mix_hash64(records["doc"]) ^ records["variant"].astype(
        np.uint64
    )
    return (doc_hashes + records["stretch"]).view(np.int64)


def _document_offsets(table: pa.Table, text: Text) -> np.ndarray:
    """Return the per-row offset that converts a position in ``text`` to a document position."""
    return table["start"].to_numpy() - text.offsets[:-1]


def _build_span_table(
    table: pa.Table,
    text: Text,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    has_content: np.ndarray,
) -> pa.Table:
    doc_offsets = _document_offsets(table, text)[rows]
    data = text.data
    byte_ranges = zip(
        *(bounds.tolist() for bounds in text.byte_spans(starts, ends)), has_content
    )
    contents = [
        data[start:end].tobytes() if include else None
        for start, end, include in byte_ranges
    ]
    return pa.table(
        {name: table[name].take(rows) for name in DOC_KEY}
        | {"start": starts + doc_offsets, "end": ends + doc_offsets}
        | {"content": pa.array(contents, pa.binary())}
    )


def sort_by_corpus_order(passages: pa.Table) -> pa.Table:
    return passages.sort_by([(name, "ascending") for name in PASSAGE_KEY])


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the symbol positions where a full window fits within the passage."""
    return np.arange(offsets[-1]) + window <= np.repeat(offsets[1:], np.diff(offsets))


def build_match_results(
    passages: pa.Table,
    text: Text,
    window: int,
    is_duplicate: np.ndarray,
    is_open: np.ndarray | bool,
) -> pa.Table:
    """Build a detector's output rows from a per-window duplicate mask.

    ``is_open`` flags the passages whose remaining windows are still unresolved.
    """
    rows = arrays.offsets_to_parent_indices(text.offsets)
    is_open = np.broadcast_to(is_open, passages.num_rows)[rows]
    should_emit = (is_duplicate | is_open) & window_start_mask(text.offsets, window)
    bounds = arrays.runs(rows, should_emit, is_duplicate)
    starts, ends = (
        positions[should_emit[bounds[:-1]]] for positions in (bounds[:-1], bounds[1:])
    )
    return _build_span_table(
        passages, text, rows[starts], starts, ends + window - 1, ~is_duplicate[starts]
    )


def find_repeated_spans(
    docs: DataFrame, router: Router, detector: RepeatDetector, block_bytes: int
) -> DataFrame:
    """Return ``doc, variant, removed_spans``: the maximal spans covered by duplicate windows."""
    content = text_or_empty().cast("binary").alias("content")
    texts_df = docs.select(*identity(), F.lit(0).cast("bigint").alias("start"), content)
    return materialize_result(
        lambda: _merge_overlapping_spans(
            _detect_repeats(texts_df, router, detector, block_bytes)
        )
    )


def _detect_repeats(
    texts_df: DataFrame, router: Router, detector: RepeatDetector, block_bytes: int
) -> DataFrame:
    span_dfs = []
    while True:
        passages_df = stage_to_disk(
            aggregate_fingerprints(texts_df, PASSAGE_KEY, router, block_bytes)
        )
        # Deduplicate by content: only the earliest copy is checked, as the rest are full duplicates.
        earliest = F.min(F.struct(*PASSAGE_KEY, "end", "home", "is_reference")).alias(
            "earliest"
        )
        deduped_df = stage_to_disk(
            passages_df.groupBy("content").agg(earliest).select("earliest.*", "content")
        )
        matches_df = stage_to_disk(detector(deduped_df, router))
        span_dfs.append(
            passages_df.join(deduped_df, PASSAGE_KEY, "anti").select(
                *PASSAGE_KEY, "end"
            )
        )
        span_dfs.append(
            matches_df.filter(F.col("content").isNull()).select(*PASSAGE_KEY, "end")
        )
        texts_df = matches_df.filter(F.col("content").isNotNull()).drop("end")
        if texts_df.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        router = replace(router, anchor=router.window, seed=router.seed + 1)


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans_df.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_df.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("removed_spans")
    )


def removed_spans() -> Column:
    """Return the ``removed_spans`` column, with nulls replaced by an empty array."""
    return F.coalesce("removed_spans", F.array())


def num_removed() -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        removed_spans(), zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def remaining_bytes(unit: type[Text]) -> Column:
    """Return ``text`` as bytes without its ``removed_spans``. Texts with no spans stay in the JVM."""

    @F.arrow_udf("BINARY")
    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        text, (data, offsets) = unit(contents), arrays.unpack_bytes(contents)
        base_offsets = np.repeat(text.offsets[:-1], spans.value_lengths().to_numpy())
        starts, ends = (
            base_offsets + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        byte_starts, byte_ends = text.byte_spans(starts, ends)
        keep_mask = np.ones(len(data), bool)
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
            keep_mask[start:end] = False
        cumulative_removed = arrays.lengths_to_offsets(byte_ends - byte_starts)[
            arrays.lengths_to_offsets(spans.value_lengths().to_numpy())
        ]
        return arrays.pack_bytes(data[keep_mask], offsets - cumulative_removed)

    content = text_or_empty().cast("binary")
    has_spans = F.size(removed_spans()) > 0
    udf_input = F.when(has_spans, content).otherwise(F.lit(b""))
    # Mark the UDF nondeterministic so a downstream filter does not rerun it in a second worker.
    remaining = remove_spans.asNondeterministic()(udf_input, removed_spans())
    return F.when(has_spans, remaining).otherwise(content)
