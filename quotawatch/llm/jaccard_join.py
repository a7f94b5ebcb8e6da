"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Order each document's shingles by document frequency. Most documents have too many unique
   shingles to reach the threshold and are pruned.
2. Deduplicate identical shingle sets.
3. Map each prefix shingle to a candidate bucket, keyed by the smallest id among the sets with that
   shingle in their short prefix (the ``home`` column). Each set is assigned to the buckets of its
   prefix shingles, so any two similar sets share at least one bucket.
4. Pack or split buckets into tiles of bounded size, in which ``prefix_filter`` finds the links
   (pairs that meet the similarity threshold).

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.census import (
    BLOCK_BYTES,
    DuplicateLookup,
    FingerprintAggregator,
    aggregate_fingerprints,
)
from quotawatch.llm.inputs import (
    DOC_KEY,
    join_doc_column,
    identity,
    unique_column_name,
    text_or_empty,
)
from quotawatch.llm.prefix_filter import PrefixFilter
from quotawatch.llm.runtime import (
    explode_partition_ids,
    required_partitions,
    hash_partition_id,
    stage_to_disk,
    total,
)
from quotawatch.operators.graph import connected_components
from quotawatch.operators.skew import HotKeys, find_hot_keys_from_counts, salted_join
from quotawatch.sources.scratch import materialize_result

_TOKENS_PER_SET = 100
_LINK_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


def shingle_sets(
    texts: arrays.ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, as flat values and offsets.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    data, offsets = arrays.unpack_bytes(texts)
    words = arrays.split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_ids, vocab_hashes = words.coded()
    word_counts = np.diff(words.offsets)
    padding = np.where(
        (word_counts > 0) & (word_counts < width), width - word_counts, 0
    )
    padded_hashes = np.insert(
        vocab_hashes[word_ids], np.repeat(words.offsets[1:], padding), 0
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    shingles = arrays.mix_hash64(arrays.rolling_hashes(padded_hashes, width)[starts])
    shingle_offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = arrays.runs(
        arrays.offsets_to_parent_indices(shingle_offsets), shingles
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, shingle_offsets
    )


@dataclass(frozen=True)
class _ShingleAggregator(FingerprintAggregator):
    """Lists each document's shared shingles, rarest first, if it has enough to form a link."""

    width: int
    threshold: Fraction

    # Key collisions can only overestimate a shingle's frequency, so they never cause a missed link.
    record = np.dtype([("key", "u4"), ("count", "u1")])
    schema = (
        "doc_id BIGINT, doc BIGINT, variant BIGINT, n_shingles BIGINT, digest BINARY,"
        " tokens ARRAY<BIGINT>"
    )

    def fingerprints(self, block: pa.Table) -> tuple[np.ndarray, None]:
        return shingle_sets(block["content"], self.width)[0], None

    def merge(self, records: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        merged = records[offsets[:-1]]
        counts = np.add.reduceat(records["count"], offsets[:-1], dtype=np.int64)
        merged["count"] = np.frexp(counts)[1]
        return merged

    def conclude(self, block: pa.Table, lookup: DuplicateLookup) -> pa.Table:
        shingles, offsets = shingle_sets(block["content"], self.width)
        record_indices = lookup.places(shingles)
        doc_indices = arrays.offsets_to_parent_indices(offsets)
        sizes = np.diff(offsets)
        shared_counts = np.bincount(
            doc_indices[record_indices >= 0], minlength=len(sizes)
        )
        is_candidate = (
            shared_counts * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )
        token_indices = np.flatnonzero(
            (record_indices >= 0) & is_candidate[doc_indices]
        )
        log_frequencies = lookup.records["count"][record_indices[token_indices]]
        tokens = shingles[
            token_indices[
                np.argsort(
                    doc_indices[token_indices] << 8 | log_frequencies, kind="stable"
                )
            ]
        ]
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        token_lists = arrays.pack_lists(
            tokens.view(np.int64),
            arrays.lengths_to_offsets(shared_counts * is_candidate),
        )
        return pa.table(
            {name: block[name] for name in ("doc_id", *DOC_KEY)}
            | {"n_shingles": sizes, "digest": digests, "tokens": token_lists}
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace into shingles of ``shingle_words`` words.
    A shorter text forms a single shingle. Rows with a null id, a null text or no words are never
    linked. Identical rows count as one document. Different texts that share an id may end up in the
    same component through that id. Empty input gives empty output.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_tokens: int = 2**18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs_df: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Existing columns with those names are overwritten. Pairs already known to be connected are
        skipped, so the cost is linear rather than quadratic in the size of a near-duplicate group.
        """
        group_col = unique_column_name(docs_df, "group")
        grouped_df = join_doc_column(
            docs_df,
            materialize_result(lambda: self._groups(docs_df, group_col)),
            group_col,
        )
        output_cols = {
            field: F.col(group_col)[field] for field in ("n_shingles", "component_id")
        }
        return grouped_df.withColumns(output_cols).drop(group_col)

    def drop_near_copies(self, docs_df: DataFrame) -> DataFrame:
        """Drop near duplicates, returning the row with the smallest id in each component unchanged.

        Rows with the same id and text are deduplicated. Different texts that share an id, or have a
        null id, are all kept unless they are linked to a smaller id.
        """
        grouped_df = self.components(
            docs_df.select("doc_id", "text", F.struct("*").alias("row"))
        )
        kept_df = grouped_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        if not docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
            kept_df = kept_df.select(*identity(), "row").dropDuplicates(DOC_KEY)
        return kept_df.select("row.*")

    def links(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the document-to-set mapping.

        The first result is ``one, other, similarity``; the second is ``doc_id, set_id, n_links``,
        where ``n_links`` counts linked documents. A set's id is the smallest id of its documents.
        Unlike ``components``, this must compare every pair within a near-duplicate group.
        """
        doc_digests_df, sets_df = self._sets(docs_df)
        candidates_df, hot_buckets = self._visits(sets_df)
        assignments_df = self._paired_chunks(
            candidates_df.withColumn("is_outsider", F.lit(True)), hot_buckets
        )
        tile_links_df = self._link_tiles(assignments_df, sets_df)
        min_id = F.least("one", "other").alias("one")
        max_id = F.greatest("one", "other").alias("other")
        links_df = stage_to_disk(
            tile_links_df.select(min_id, max_id, "similarity").distinct()
        )

        doc_counts_df = sets_df.select("set_id", F.col("count").alias("copies"))
        endpoints = F.explode(
            F.array(F.array("one", "other"), F.array("other", "one"))
        ).alias("ends")
        neighbors_df = links_df.select(endpoints).join(
            doc_counts_df, F.col("ends")[1] == F.col("set_id")
        )
        match_counts_df = neighbors_df.selectExpr(
            "ends[0] AS set_id", "copies"
        ).unionByName(doc_counts_df)
        link_counts_df = match_counts_df.groupBy("set_id").agg(
            (F.sum("copies") - 1).alias("n_links")
        )
        members_df = _expand_sets_to_docs(
            doc_digests_df, sets_df.join(link_counts_df, "set_id"), "set_id", "n_links"
        )
        return links_df, members_df.select("doc_id", "set_id", "n_links").fillna(
            0, ["n_links"]
        )

    def _groups(self, docs_df: DataFrame, output_col: str) -> DataFrame:
        doc_digests_df, sets_df = self._sets(docs_df)
        candidates_df, hot_buckets = self._visits(sets_df)
        links_df = stage_to_disk(
            self._link_tiles(self._first_seats(candidates_df), sets_df).drop(
                "similarity"
            )
        )
        components_df = stage_to_disk(connected_components(links_df))
        if not (oversized_df := candidates_df.filter("parts > 1")).isEmpty():
            flagged_df = _flag_outside_largest_group(
                _with_group(oversized_df, components_df), hot_buckets
            )
            assignments_df = self._paired_chunks(flagged_df, hot_buckets)
            if not (
                new_links_df := stage_to_disk(
                    self._link_tiles(assignments_df, sets_df).drop("similarity")
                )
            ).isEmpty():
                components_df = stage_to_disk(
                    connected_components(new_links_df.union(components_df))
                )
        output_struct = F.struct("n_shingles", F.col("group").alias("component_id"))
        members_df = _expand_sets_to_docs(
            doc_digests_df, _with_group(sets_df, components_df), "group"
        )
        return members_df.select(*DOC_KEY, output_struct.alias(output_col))

    def _sets(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``digest``, and the distinct shingle sets that could be linked."""
        content = text_or_empty().cast("binary").alias("content")
        texts_df = docs_df.select(F.col("doc_id").cast("bigint"), *identity(), content)
        aggregator = _ShingleAggregator(self.shingle_words, self._share)
        shingled_df = stage_to_disk(
            aggregate_fingerprints(texts_df, DOC_KEY, aggregator, self.block_bytes)
        )
        linkable_df = shingled_df.filter(
            (F.size("tokens") > 0) & F.col("doc_id").isNotNull()
        )
        sets_df = stage_to_disk(
            linkable_df.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("set_id"),
                F.first("tokens").alias("tokens"),
                F.count("*").alias("count"),
            )
        )
        return shingled_df.drop("tokens"), sets_df

    def _visits(self, sets_df: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Return ``home, set_id, load, parts`` for buckets with several sets, and the hot buckets.

        The smaller set of a similar pair must share a larger fraction of its shingles than the
        threshold, so a shorter prefix is enough to define the buckets.
        """
        prefixes_df = sets_df.select(
            "set_id",
            (F.size("tokens") + _TOKENS_PER_SET).alias("load"),
            _prefix_length(2 * self._share / (1 + self._share)).alias("short_prefix"),
            F.posexplode(F.slice("tokens", 1, _prefix_length(self._share))).alias(
                "place", "token"
            ),
        )
        short_prefixes_df = prefixes_df.filter(F.col("place") < F.col("short_prefix"))
        row_count = F.count("*").alias("count")
        token_buckets_df = stage_to_disk(
            short_prefixes_df.groupBy("token").agg(
                F.min("set_id").alias("home"), row_count
            )
        )
        bucketed_df = salted_join(
            prefixes_df,
            token_buckets_df,
            "token",
            "inner",
            find_hot_keys_from_counts(token_buckets_df, "token"),
        )
        candidates_df = stage_to_disk(
            bucketed_df.select("home", "set_id", "load").distinct()
        )
        bucket_sizes_df = candidates_df.groupBy("home").agg(
            self._chunks("load").alias("parts"), row_count
        )
        shared_buckets_df = stage_to_disk(bucket_sizes_df.filter("count > 1"))
        hot_buckets = find_hot_keys_from_counts(shared_buckets_df, "home")
        return (
            stage_to_disk(
                salted_join(
                    candidates_df,
                    shared_buckets_df.drop("count"),
                    "home",
                    "inner",
                    hot_buckets,
                )
            ),
            hot_buckets,
        )

    def _chunks(self, load: Column | str) -> Column:
        """Return the number of half-tile chunks needed to hold the sum of ``load``."""
        return F.coalesce(F.ceil(F.sum(load) * 2 / self.tile_tokens), F.lit(0))

    def _first_seats(self, candidates_df: DataFrame) -> DataFrame:
        """Assign first-pass tiles: pack small buckets whole and hash-partition large ones twice.

        The two partitionings overlap, so a large near-duplicate group ends up connected.
        """
        is_split = F.col("parts") > 1
        total_load = total(
            candidates_df, F.col("load") * F.when(is_split, 2).otherwise(1)
        )
        part_ids = F.explode(
            F.array(
                *[
                    hash_partition_id(F.col("parts"), "set_id", F.lit(seed))
                    for seed in range(2)
                ]
            )
        )
        tile = hash_partition_id(
            required_partitions(total_load, self.tile_tokens), "home", "part"
        )
        assignments_df = (
            candidates_df.withColumn("part", part_ids)
            .select(tile.alias("tile"), "set_id")
            .distinct()
        )
        return assignments_df.withColumns(
            {"side": F.col("set_id"), "group": F.col("set_id")}
        )

    def _paired_chunks(
        self, candidates_df: DataFrame, hot_buckets: HotKeys
    ) -> DataFrame:
        """Assign tiles that pair each flagged set with every other set in its bucket exactly once.

        Sets flagged ``is_outsider`` fill a bucket's first chunks. Each tile is a pair of chunks.
        """
        is_outsider = F.col("is_outsider")
        num_outer = F.col("outer")
        num_inner = F.col("inner")
        chunk_counts_df = candidates_df.groupBy("home").agg(
            self._chunks(F.when(is_outsider, F.col("load"))).alias("outer"),
            self._chunks(F.when(~is_outsider, F.col("load"))).alias("inner"),
        )
        outer_chunk = hash_partition_id(num_outer, "set_id")
        inner_chunk = num_outer + hash_partition_id(num_inner, "set_id")
        own_chunk = F.when(is_outsider, outer_chunk).otherwise(inner_chunk)
        paired_chunk = explode_partition_ids(
            F.when(is_outsider, num_outer + num_inner).otherwise(num_outer)
        )
        with_counts_df = salted_join(
            candidates_df,
            stage_to_disk(chunk_counts_df.filter(num_outer > 0)),
            "home",
            "inner",
            hot_buckets,
        )
        chunked_df = with_counts_df.withColumn("own", own_chunk)
        tile = F.array("home", F.least("own", "met"), F.greatest("own", "met"))
        side = F.when(F.col("own") == F.col("met"), F.col("set_id")).otherwise(
            F.col("own")
        )
        assignments_df = chunked_df.withColumn("met", paired_chunk).withColumns(
            {"tile": tile, "side": side}
        )
        return assignments_df.select(
            "tile", "set_id", "side", *{"group"}.intersection(candidates_df.columns)
        )

    def _link_tiles(self, assignments_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Find the links in each tile, or only those that merge groups if ``group`` is present."""
        threshold = self._share

        def find_tile_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            set_ids, sizes, sides = (
                tile[name].to_numpy() for name in ("set_id", "n_shingles", "side")
            )
            prefix_filter = PrefixFilter(
                *arrays.unpack_lists(tile["tokens"]), sizes, threshold
            )
            if "group" in tile.column_names:
                links = prefix_filter.joining_links(sides, tile["group"].to_numpy())
            else:
                links = prefix_filter.links(sides)
            rows = [
                {
                    "one": set_ids[left],
                    "other": set_ids[right],
                    "similarity": similarity,
                }
                for left, right, similarity in links
            ]
            return pa.Table.from_pylist(rows, _LINK_SCHEMA)

        # Staging gives Spark the true size of the assignments, so it can broadcast them when they
        # are small instead of shuffling the sets.
        tiles = (
            stage_to_disk(assignments_df)
            .join(sets_df.drop("digest", "count"), "set_id")
            .groupBy("tile")
        )
        return tiles.applyInArrow(
            find_tile_links, "one BIGINT, other BIGINT, similarity DOUBLE"
        )


def _prefix_length(overlap_ratio: Fraction) -> Column:
    """Return the prefix length that must contain a match if ``overlap_ratio`` of a set matches."""
    min_overlap = F.ceil(
        F.col("n_shingles") * overlap_ratio.numerator / overlap_ratio.denominator
    )
    return (F.size("tokens") - min_overlap + 1).cast("int")


def _with_group(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df.toDF("set_id", "group"), "set_id", "left")
    return joined_df.withColumn("group", F.coalesce("group", "set_id"))


def _expand_sets_to_docs(
    doc_digests_df: DataFrame, sets_df: DataFrame, label_col: str, *extra_cols: str
) -> DataFrame:
    """Join each set's columns onto its documents, defaulting ``label_col`` to ``doc_id``."""
    lookup_df = stage_to_disk(sets_df.select("digest", "count", label_col, *extra_cols))
    can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    hot_keys = find_hot_keys_from_counts(lookup_df, "digest")
    joined_df = salted_join(
        doc_digests_df.filter(can_match), lookup_df, "digest", "left", hot_keys
    )
    members_df = joined_df.unionByName(
        doc_digests_df.filter(~can_match), allowMissingColumns=True
    )
    return members_df.withColumn(label_col, F.coalesce(label_col, "doc_id"))


def _flag_outside_largest_group(
    candidates_df: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Flag sets outside their bucket's largest group. Any missing link involves one of them."""
    candidates_df = stage_to_disk(candidates_df)
    group_sizes_df = candidates_df.groupBy("home", "group").count()
    largest_groups_df = group_sizes_df.groupBy("home").agg(
        F.max_by("group", "count").alias("largest")
    )
    joined_df = salted_join(
        candidates_df, stage_to_disk(largest_groups_df), "home", "inner", hot_buckets
    )
    return joined_df.withColumn("is_outsider", F.col("group") != F.col("largest"))
