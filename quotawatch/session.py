"""Spark session setup, partition tuning and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotawatch.sources.files import Location

T = TypeVar("T")

# These settings affect only performance and memory usage, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state has one row per company, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows plan building by half.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6

# Filings are 3-4x larger in memory than in Parquet.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

# Sorting filings for a join and again for window functions needs about 15x their size in memory.
SORTED_BYTES_PER_TASK = 8 * 2**20
_FILE_SAMPLE_SIZE = 32

# Target file or shuffle read size per task under ``small_tasks``: about one million rows.
READ_BYTES_PER_TASK = 16 * 2**20

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("quotawatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Spark's default of 200 is too many for a laptop and far too few for terabytes. Adaptive query
    execution coalesces the partitions when a job needs fewer.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, estimate_partition_count(spark, input_bytes)
        )


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the partition count for an input size, with at least one partition per core."""
    num_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``, sampling them if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sampled_bytes = sum(
        Location(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the number of tasks needed to sort the input files of ``df``.

    Returns None if the default parallelism is sufficient. By default, Spark coalesces partitions
    by compressed size, which puts millions of snapshot rows into a single task.
    """
    num_tasks = estimate_input_bytes(df) // SORTED_BYTES_PER_TASK
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return None
    return min(num_tasks, MAX_SHUFFLE_PARTITIONS)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already configured."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily limit partition sizes so tasks can sort in memory. User settings take precedence.

    Spark sizes tasks in compressed bytes, so its defaults allow many millions of filings per task.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": READ_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": READ_BYTES_PER_TASK,
    }
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        scaled_bytes = input_bytes * INPUT_BYTES_PER_PARTITION // SORTED_BYTES_PER_TASK
        initial_partitions_key = (
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        settings[initial_partitions_key] = estimate_partition_count(spark, scaled_bytes)
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(default_setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Executors left idle by one action can run tasks from another. The actions inherit the caller's
    scratch scope and job group, so cancelling the group also cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
