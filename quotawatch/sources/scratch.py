"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession

from quotawatch.sources.files import Location, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder, removed at exit.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="quotawatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the checkpoint directory, deleted at application exit."""
    folder = Location(spark, get_checkpoint_dir(spark)).add_folder(prefix)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit. Results must not depend on it later."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_scoped_folder(spark: SparkSession) -> str:
    """Create an empty directory, deleted when the enclosing scope (or the application) exits."""
    folder = Location(spark, get_checkpoint_dir(spark)).add_folder("step")
    if (folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        folders.append(folder)
    return folder.path


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so the result is broadcast exactly when it is small. The table is deleted when the
    enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    return _write_and_read(frame, create_scoped_folder(frame.sparkSession), compression)


def _write_and_read(
    frame: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    frame.write.parquet(f"{folder}/rows", compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


class IterationCheckpointer:
    """Checkpoint the state of each iteration, then delete the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._root = Location(spark, create_scoped_folder(spark))
        self._current: OwnedFolder | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        previous, self._current = self._current, self._root.add_folder("state")
        checkpointed = _write_and_read(frame, self._current.path)
        if previous:
            previous.remove()
        return checkpointed


def materialize_counting(
    frame: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with a count of all rows, or of ``where`` matches."""
    # An Observation would avoid the second job, but in Spark 4.1 it makes the session, and every
    # Spark ML model fitted in it, unserializable.
    materialized = materialize(frame)
    return (
        materialized,
        (materialized if where is None else materialized.filter(where)).count(),
    )
