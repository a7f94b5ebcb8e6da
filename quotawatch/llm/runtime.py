"""Spark helpers that limit disk and memory usage when rows contain full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_setting,
    estimate_partition_count,
)
from quotawatch.sources.files import Location
from quotawatch.sources.scratch import materialize

MEGABYTE = 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the user has configured a size.

    With Spark's default of 64 MB, every task buffers several copies of that size off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * MEGABYTE)


def scale_shuffle_partitions(spark: SparkSession, table_path: str) -> None:
    """Scale the initial shuffle partition count to a table, unless the user has configured a count.

    The count only increases, so reading a small table cannot under-partition a job on a large one.
    Adaptive query execution coalesces the partitions that a stage does not need.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        current_count = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
            SHUFFLE_PARTITIONS_KEY
        )
        if (
            target_count := estimate_partition_count(
                spark, Location(spark, table_path).size()
            )
        ) > int(current_count):
            spark.conf.set(_INITIAL_PARTITIONS, target_count)


def stage_to_disk(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and clean up its shuffle files."""
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df, compression="zstd")


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def required_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a partition id in ``[0, num_partitions)``, stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))


def explode_partition_ids(num_partitions: int | Column) -> Column:
    """Replicate the row once for each partition id in ``[0, num_partitions)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions).cast("bigint") - 1))
