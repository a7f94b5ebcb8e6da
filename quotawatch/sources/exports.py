"""Exports for downstream consumers, each in its own directory with a stable name.

Tables are written to a hidden staging directory and renamed into place once all writes succeed.
The previous export is archived under ``_earlier``, which readers ignore, so that it can be
compared, restored or expired later.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotawatch.session import run_concurrently
from quotawatch.sources.files import Location
from quotawatch.sources.scratch import create_scratch_folder
from quotawatch.sources.store import Table

log = logging.getLogger(__name__)

_EXPORT_MARKER = "_EXPORT"


def export(
    spark: SparkSession, out_dir: str | None, *outputs: tuple[Table, DataFrame]
) -> list[DataFrame]:
    """Write each output to ``<out_dir>/<table name>`` and return DataFrames over the new files.

    Raises ``FileExistsError`` before writing if a target exists and is not a previous export.
    """
    root = Location(spark, out_dir or create_scratch_folder(spark, "export"))
    tables = [table for table, _ in outputs]
    targets = [root / table.name for table in tables]
    for target in targets:
        if target.exists() and not (target / _EXPORT_MARKER).exists():
            raise FileExistsError(
                f"{target.path} is not an earlier export; choose another folder"
            )

    now = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    staging = root.add_folder("_draft")
    try:
        writes = [
            partial(table.write, df, (staging / table.name).path)
            for table, df in outputs
        ]
        run_concurrently(spark, *writes)
        archive = (
            (root / "_earlier").add_folder(now)
            if any(t.exists() for t in targets)
            else None
        )
        for table, target in zip(tables, targets):
            (staging / table.name).add_file(_EXPORT_MARKER, "")
            if target.exists():
                target.move_to(archive / table.name)
            (staging / table.name).move_to(target)
            log.info("exported %s", target.path)
    finally:
        staging.remove()
    return [
        table.scan(spark, target.path, [target.path])
        for table, target in zip(tables, targets)
    ]
