"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, keeping the row with the greatest ``order_columns`` values.

    Spark runs this as a window group limit with a partial step *before* the shuffle, so each input
    task emits at most one row per key. A hot key holding a third of the table is therefore reduced
    map-side and never concentrated in one task.
    """
    latest_first_window = Window.partitionBy(*key_columns).orderBy(
        *[F.desc(name) for name in order_columns]
    )
    ranked = df.withColumn("_recency", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("_recency") == 1).drop("_recency")
