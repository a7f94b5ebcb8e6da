"""Prefilter join inputs with a single-hash Bloom filter to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, which keeps it small enough to broadcast.
BITMAP_WORDS = 1_000_000


def split_by_key_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and definite non-matches.

    There are no false negatives. Hash collisions give a false positive rate of about one in sixty
    per million keys.
    """
    key_hash = F.xxhash64(*[F.col(name).cast(df.schema[name].dataType) for name in on])
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_bit_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_bit_set).select(df.columns), joined_df.filter(
        ~is_bit_set
    ).select(df.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys``, shuffling only the possible matches from ``split_by_key_filter``.

    Rows are repartitioned by ``on``, so later windows and joins on those columns can reuse the
    partitioning.
    """
    candidates_df, _ = split_by_key_filter(df, keys, on)
    return (
        candidates_df.repartition(*on)
        .join(keys, list(on), "left_semi")
        .select(df.columns)
    )
