"""Exact deduplication using an extendible hash index on shared storage. Rows stay in the JVM.

Texts are duplicates if their bytes match after ASCII lowercasing. The leading bits of a text's hash
select a directory slot, which maps to a bucket. Each bucket's key range is processed by one task,
which compares the bytes of texts with the same key, merges duplicates and chains hash collisions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotawatch.llm.inputs import DOC_KEY, identity, unique_column_name, text_or_empty
from quotawatch.llm.runtime import MEGABYTE, stage_to_disk
from quotawatch.operators import skew
from quotawatch.sources.files import Location
from quotawatch.sources.scratch import materialize_result, create_scoped_folder

BUCKET_BYTES = 16 * MEGABYTE

# Caps the directory, and the size histogram collected to build it, at about a million slots.
MAX_DEPTH = 20

_ENTRY_BYTES = 100
_ENTRY_SCHEMA = (
    "key BIGINT, link INT, content BINARY, size INT, text_sha256 STRING,"
    " keep_id BIGINT, group_size BIGINT, bucket INT"
)


@dataclass(frozen=True)
class BucketDirectory:
    """Each slot's local depth: the number of leading bits shared by the keys in its bucket."""

    local_depths: bytes = bytes(1)

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket id for ``key``, which is the index of the bucket's first slot."""
        slot = _leading_bits(key, self.depth)
        local_depth = F.ascii(
            F.substring(F.lit(self.local_depths), slot + 1, F.lit(1)).cast("string")
        )
        return slot - slot % F.pow(2, self.depth - local_depth).cast("int")

    def split_overfull(self, range_sizes: list[int], capacity: int) -> BucketDirectory:
        """Split buckets until each fits within ``capacity`` or covers a single key range.

        ``range_sizes`` is a size histogram over equal-width key ranges. The directory doubles
        whenever a bucket that needs splitting has only one slot.
        """
        histogram_depth = len(range_sizes).bit_length() - 1
        prefix_sums = [0, *accumulate(range_sizes)]
        local_depths, depth = list(self.local_depths), self.depth

        def is_overfull(slot: int, local_depth: int) -> bool:
            prefix = slot >> depth - local_depth
            width = 1 << histogram_depth - local_depth
            return (
                width > 1
                and prefix_sums[(prefix + 1) * width] - prefix_sums[prefix * width]
                > capacity
            )

        while True:
            new_depths = [
                d + is_overfull(slot, d) for slot, d in enumerate(local_depths)
            ]
            if new_depths == local_depths:
                return BucketDirectory(bytes(local_depths))
            if max(new_depths) > depth:
                new_depths, depth = [d for d in new_depths for _ in range(2)], depth + 1
            local_depths = new_depths


def _leading_bits(key: Column, num_bits: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(key, 1), 63 - num_bits).cast("int")


@dataclass(frozen=True)
class HashIndex:
    """An immutable index version that stores the row count and largest id of each distinct text.

    ``HashIndex(spark)`` creates an empty index. Keys are ``key_bits`` bits wide; using fewer bits
    lengthens collision chains but does not affect results.
    """

    spark: SparkSession
    path: str | None = None
    directory: BucketDirectory = BucketDirectory()
    key_bits: int = 64

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> HashIndex:
        metadata = json.loads((Location(spark, path) / "directory.json").read_text())
        return cls(
            spark,
            path,
            BucketDirectory(bytes(metadata["local_depths"])),
            metadata["key_bits"],
        )

    def entries(self) -> DataFrame:
        """Read the stored entries. ``link`` is a text's position in its key's collision chain."""
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.path}/buckets")

    def add(
        self, docs_df: DataFrame, output_dir: str, bucket_bytes: int = BUCKET_BYTES
    ) -> HashIndex:
        """Write a new version with ``docs_df`` added under ``output_dir``. This one stays valid."""
        return self._insert(
            docs_df,
            _add_hash_keys(_sized(docs_df), self.key_bits),
            output_dir,
            bucket_bytes,
        )

    def look_up(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size`` per row, with nulls for texts not in the index."""
        entries_df = self.entries().select("text_sha256", "keep_id", "group_size")
        hashes_df = stage_to_disk(
            _add_hash_keys(_sized(docs_df), self.key_bits).select(
                "doc_id", "text_sha256"
            )
        )
        joined_df = skew.salted_join(hashes_df, entries_df, "text_sha256")
        return joined_df.select("doc_id", "keep_id", "group_size")

    def _insert(
        self, docs_df: DataFrame, sizes_df: DataFrame, output_dir: str, capacity: int
    ) -> HashIndex:
        """Insert documents, using their precomputed ``key`` and ``size`` from ``sizes_df``."""
        texts_df = _sized(docs_df).selectExpr(
            "text", "size", "doc_id AS keep_id", "1L AS group_size"
        )
        sizes_df = sizes_df.select("key", "size")
        if self.path:
            existing_df = self.entries().withColumn(
                "text", F.col("content").cast("string")
            )
            texts_df, sizes_df = (
                df.union(existing_df.select(df.columns)) for df in (texts_df, sizes_df)
            )
        key_counts_df = stage_to_disk(sizes_df.groupBy("key", "size").count())
        entry_bytes = F.col("size").cast("bigint") + _ENTRY_BYTES
        is_hot = (F.col("count") - 1) * entry_bytes > capacity // 8
        total_bytes, num_hot_keys = key_counts_df.agg(
            F.sum(entry_bytes), F.count_if(is_hot)
        ).first()
        directory = self._grown(
            key_counts_df.select("key", entry_bytes.alias("load")),
            total_bytes or 0,
            capacity,
        )
        keyed_df = _add_hash_keys(texts_df, self.key_bits)
        if num_hot_keys:
            keyed_df = _preaggregate_hot_texts(
                texts_df, key_counts_df.filter(is_hot), num_hot_keys, self.key_bits
            )

        bucketed_df = keyed_df.withColumn("bucket", directory.bucket_of(F.col("key")))
        entries_df = _merge_duplicates(
            bucketed_df.repartitionById(2**directory.depth, "bucket"), "bucket"
        )
        chain_window = Window.partitionBy("bucket", "key").orderBy("content")
        version_dir = Location(self.spark, output_dir).add_folder("index")
        entries_df.withColumns(
            {
                "link": F.row_number().over(chain_window),
                "text_sha256": F.sha2("content", 256),
            }
        ).write.parquet(
            f"{version_dir.path}/buckets", partitionBy="bucket", compression="zstd"
        )
        metadata = {
            "local_depths": list(directory.local_depths),
            "key_bits": self.key_bits,
        }
        version_dir.add_file("directory.json", json.dumps(metadata))
        return HashIndex(self.spark, version_dir.path, directory, self.key_bits)

    def _grown(
        self, key_sizes_df: DataFrame, total_bytes: int, capacity: int
    ) -> BucketDirectory:
        histogram_depth = min(
            MAX_DEPTH,
            max(self.directory.depth, (total_bytes // capacity).bit_length() + 2),
        )
        key_range = _leading_bits(F.col("key"), histogram_depth)
        range_sizes = dict(key_sizes_df.groupBy(key_range).sum("load").collect())
        return self.directory.split_overfull(
            [range_sizes.get(i, 0) for i in range(2**histogram_depth)], capacity
        )


def _sized(docs_df: DataFrame) -> DataFrame:
    text = text_or_empty()
    doc_id = F.col("doc_id").cast("bigint")
    size = F.octet_length(text).alias("size")
    return docs_df.select(doc_id, *identity(), text.alias("text"), size)


def _add_hash_keys(texts_df: DataFrame, key_bits: int) -> DataFrame:
    text = F.col("text")
    # For ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    normalized_df = texts_df.withColumn("content", lowercased.cast("binary")).drop(
        "text"
    )
    key = F.shiftleft(F.xxhash64("content"), 64 - key_bits)
    return normalized_df.withColumns(
        {"key": key, "text_sha256": F.sha2("content", 256)}
    )


def _merge_duplicates(df: DataFrame, *partition_cols: str) -> DataFrame:
    return df.groupBy(*partition_cols, "key", "content", "size").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _preaggregate_hot_texts(
    texts_df: DataFrame, hot_keys_df: DataFrame, num_hot_keys: int, key_bits: int
) -> DataFrame:
    """Pre-aggregate heavily duplicated texts map-side to avoid skew in their bucket's task."""
    sizes_df = skew.broadcast_if_small(hot_keys_df.select("size"), num_hot_keys)
    keys_df = skew.broadcast_if_small(
        hot_keys_df.select("key", "size", "count"), num_hot_keys
    )
    # Filter by size first so that almost no text has to be lowercased twice.
    hot_df = _add_hash_keys(texts_df.join(sizes_df, "size", "semi"), key_bits).join(
        keys_df, ["key", "size"]
    )
    non_hot_df = (
        _add_hash_keys(texts_df, key_bits)
        .join(keys_df, ["key", "size"], "left")
        .filter("count IS NULL")
    )
    merged_df = _merge_duplicates(hot_df)
    return non_hot_df.select(merged_df.columns).union(merged_df)


def _classify_duplicates(
    docs_df: DataFrame, index_dir: str | None, capacity: int, key_bits: int
) -> DataFrame:
    spark = docs_df.sparkSession
    keyed_df = _add_hash_keys(_sized(docs_df), key_bits)
    hashes_df = stage_to_disk(
        keyed_df.drop("content").withColumn("row", F.monotonically_increasing_id())
    )

    def build_duplicate_groups() -> DataFrame:
        empty_index = HashIndex(spark, key_bits=key_bits)
        index = empty_index._insert(
            docs_df, hashes_df, index_dir or create_scoped_folder(spark), capacity
        )
        kept_row = F.max(F.struct("doc_id", "variant", "row"))["row"].alias("kept_row")
        entries_df = index.entries().select("text_sha256", "keep_id", "group_size")
        return entries_df.join(
            hashes_df.groupBy("text_sha256").agg(kept_row), "text_sha256"
        )

    classified_df = skew.salted_join(
        hashes_df, materialize_result(build_duplicate_groups), "text_sha256"
    )
    return classified_df.withColumn("kept", F.col("row") == F.col("kept_row"))


def find_exact_duplicates(
    docs_df: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs_df``.

    In each group of duplicate texts, the row with the largest ``doc_id`` is kept. Null texts are
    treated as empty, and null ids sort lowest. Identical rows all count towards ``group_size``, and
    exactly one row per group is marked ``kept``. Other columns are ignored, and empty input gives
    empty output. If ``index_dir`` is given, the index is persisted under it.
    """
    classified_df = _classify_duplicates(docs_df, index_dir, bucket_bytes, key_bits)
    return classified_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    key_col = unique_column_name(docs_df, "identity")
    kept_df = _classify_duplicates(docs_df, None, bucket_bytes, key_bits=64).filter(
        "kept"
    )
    distinct_df = docs_df.withColumn(key_col, F.struct(*identity())).dropDuplicates(
        [key_col]
    )
    # The join key types must match, including nullability, or a cast would reshuffle the texts.
    non_null_key = F.struct(
        *[F.coalesce(name, F.lit(0)).alias(name) for name in DOC_KEY]
    )
    return distinct_df.join(kept_df.select(non_null_key.alias(key_col)), key_col).drop(
        key_col
    )
