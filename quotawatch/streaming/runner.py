"""Run a streaming job on a stream, or on the files available in an input folder."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotawatch.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_setting,
    estimate_partition_count,
    small_tasks,
)
from quotawatch.sources.files import Location
from quotawatch.sources.inputs import SCHEMAS, input_path, read_input
from quotawatch.sources.scratch import scratch_scope
from quotawatch.sources.store import Store

# Upper limit on the input size of a micro-batch, regardless of the backlog.
MAX_BATCH_BYTES = 64 * 2**30

_FILES_PER_BATCH = 4
_MAX_ROWS_PER_FILE = 5_000_000


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that maintain tables in a store. A running job must be the only writer."""

    store: Store

    name: ClassVar[str]
    feed: ClassVar[str] = "headcounts"

    def open(self, stream_df: DataFrame) -> DataFrame:
        """Initialise or refresh the job's tables, and return the stream to pass to ``absorb``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent for replayed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last micro-batch."""


@dataclass
class StreamingJobWithRegister(StreamingJob, ABC):
    """A streaming job that validates its input against a static company and sector register."""

    companies: DataFrame
    sectors: DataFrame


def start(
    job: StreamingJob,
    stream_df: DataFrame,
    every: str | None = None,
    feed_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Start a job on any stream with its feed's columns, resuming from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs continuously.
    Otherwise it stops after processing the available data. Unless set on the session, the shuffle
    partition count is derived from ``feed_bytes``, the feed's current or expected size. Spark fixes
    that count when the job first starts.
    """
    spark = job.store.spark
    num_partitions = estimate_partition_count(spark, feed_bytes)

    @contextmanager
    def apply_partition_settings() -> Iterator[None]:
        with small_tasks(spark, feed_bytes), default_setting(
            spark, SHUFFLE_PARTITIONS_KEY, num_partitions
        ):
            yield

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Queries that start from a stored table run in the store's session, not the batch's.
        with scratch_scope(), apply_partition_settings():
            job.absorb(batch_df)
        job.store.publish()

    # A previous run of the same job instance may have failed with a batch partially written.
    job.store.reopen()
    with scratch_scope(), apply_partition_settings():
        prepared_df = job.open(stream_df)
    if job.store.has_changes:
        job.store.publish()
    writer = (
        prepared_df.writeStream.outputMode("update")
        .option("checkpointLocation", (job.store.root / "checkpoints" / job.name).path)
        .foreachBatch(process_batch)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with apply_partition_settings():
        return writer.trigger(**trigger).start()


def process_available_files(
    job: StreamingJob, data_dir: str, batches: int
) -> DataFrame:
    """Process the feed's new files and return the job's result."""
    stream_df, feed_bytes = read_feed(job.store, data_dir, job.feed, batches)
    # Spark splits a micro-batch's files into tasks before it calls foreachBatch.
    with small_tasks(job.store.spark, feed_bytes):
        start(job, stream_df, feed_bytes=feed_bytes).awaitTermination()
    return job.result()


def read_feed(
    store: Store, data_dir: str, feed: str, batches: int
) -> tuple[DataFrame, int]:
    """Return an input table as a stream with its fixed schema, and its current size in bytes.

    The data is read in roughly ``batches`` micro-batches, or more if ``MAX_BATCH_BYTES`` requires.
    A folder is read in place. A single file would yield only one micro-batch, so it is first split
    into smaller files staged in the store, once per version of the file.
    """
    spark = store.spark
    source = Location(spark, input_path(data_dir, feed))
    path_glob = source.path
    if not source.is_folder():
        staging_dir = store.root / "deliveries" / feed
        source = staging_dir / source.stamp()
        path_glob = f"{staging_dir.path}/*"
        if not (source / "_SUCCESS").exists():
            _split_into_batch_files(
                read_input(spark, data_dir, feed), source.path, batches
            )
    feed_bytes = source.size()
    batch_bytes = min(feed_bytes // batches + 1, MAX_BATCH_BYTES)
    reader = spark.readStream.schema(SCHEMAS[feed]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path_glob), feed_bytes


def _split_into_batch_files(df: DataFrame, output_dir: str, batches: int) -> None:
    """Write ``df`` to enough files for every micro-batch, in row order and without a shuffle."""
    rows_per_file = min(
        math.ceil(df.count() / (batches * _FILES_PER_BATCH)), _MAX_ROWS_PER_FILE
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir, mode="append"
    )
