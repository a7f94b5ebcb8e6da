"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows is salted across several tasks in a join.
HOT_KEY_ROWS = 200_000

# Maximum row count for broadcasting a narrow table of a few numeric columns.
BROADCAST_ROWS = 1_000_000

# A frequent-items sketch of this size has an error of at most 0.2% of its input rows.
_SKETCH_ITEMS = 1_000
_SKETCH_LANES = 64
_HOT_KEY_SHARE = 0.005

# Maps each hot key's hash to its number of salt buckets.
HotKeys = dict[int, int]


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``value, approx_rows`` for values estimated at ``min_share`` or more of non-null rows.

    Each task emits one fixed-size sketch, regardless of cardinality. Sketches are first merged in
    a few dozen buckets, so that no single task has to merge them all. The estimation error is at
    most 0.3% of the total row count.
    """
    values_df = df.select(value.alias("value")).filter(F.col("value").isNotNull())
    sketch = F.expr(f"approx_top_k(value, {_SKETCH_ITEMS}, {_SKETCH_ITEMS})")
    partial_top_k = (
        values_df.withColumn("lane", F.spark_partition_id() % _SKETCH_LANES)
        .groupBy("lane")
        .agg(sketch.alias("top"), F.count("*").alias("seen"))
    )
    merged_top_k = partial_top_k.agg(
        F.flatten(F.collect_list("top")).alias("top"), F.sum("seen").alias("seen")
    )
    return (
        merged_top_k.select("seen", F.inline("top"))
        .groupBy(F.col("item").alias("value"), "seen")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= F.col("seen") * min_share)
        .drop("seen")
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the hot values of ``key`` with one scan of that column and no shuffle of its rows.

    A hot key accounts for at least 0.5% of the rows, so there are a few hundred at most. Milder
    skew is left to Spark's adaptive skew join.
    """
    frequent_keys = find_frequent_values(df, F.xxhash64(key), _HOT_KEY_SHARE)
    return _collect_salt_counts(
        frequent_keys.filter(F.col("approx_rows") >= HOT_KEY_ROWS)
    )


def find_hot_keys_from_counts(counts: DataFrame, key: str) -> HotKeys:
    """Find hot keys like ``find_hot_keys``, using a precomputed row ``count`` per key."""
    hot = counts.filter(F.col("count") >= HOT_KEY_ROWS).select(F.xxhash64(key), "count")
    return _collect_salt_counts(
        hot.orderBy(F.desc("count")).limit(round(1 / _HOT_KEY_SHARE))
    )


def _collect_salt_counts(hot: DataFrame) -> HotKeys:
    return {
        key_hash: num_rows // HOT_KEY_ROWS + 1 for key_hash, num_rows in hot.collect()
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left- or inner-join ``df`` to ``lookup_df``, which must have one row per ``key``.

    Hot keys are salted by input partition id, which is stable across task retries and spreads even
    exact duplicates. Only the lookup rows for hot keys are replicated. Pass ``hot`` if the hot
    keys are already known or cheaper to compute elsewhere.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, key, how)
    salt_counts_by_hash = F.create_map(
        *[F.lit(n).cast("bigint") for pair in hot.items() for n in pair]
    )
    salt_count = F.coalesce(salt_counts_by_hash[F.xxhash64(key)], F.lit(1))
    salted_df = df.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its guaranteed row count bound is small enough."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS else df
