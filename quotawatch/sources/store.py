"""A file-based table store with atomic multi-table commits.

Spark commits each write independently, but a load has to publish several tables atomically. Each
write therefore goes to a new folder, and a release (a small JSON manifest) lists the folders that
make up each table::

    <root>/monthly_snapshots/write=00000002-<id>/snapshot_month=2023-12-01/part-*.parquet
    <root>/releases/00000002.json

Readers use the latest release. Writes from a job that stops before publishing are never visible,
and a job can overwrite a table that it is reading. A store supports a single writer; a concurrent
writer fails when it tries to publish.
"""

from __future__ import annotations

import json
import time
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.sieve import filter_by_keys
from quotawatch.sources.files import Location, OwnedFolder
from quotawatch.sources.scratch import create_scratch_folder

# Number of layers (one folder per write) at which a partition's newest layers are compacted.
MAX_LAYERS = 16

# Retention period for superseded writes, so that in-flight readers can finish.
GRACE_SECONDS = 3600


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed for a lossless write/read round trip."""

    name: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table definition: schema, partitioning, primary key and file format.

    A table with a ``key`` is deduplicated on that key, keeping the row with the highest values in
    the ``order`` columns.
    """

    name: str
    schema: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    file_format: FileFormat = field(default_factory=FileFormat)

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> Table:
        """Define an unpartitioned Parquet table with the schema of ``df``."""
        return cls(name, df.schema.toNullable().toDDL())

    def write(self, df: DataFrame, folder: str, arranged: bool = False) -> None:
        """Select the table's columns from ``df`` and write them to an empty folder.

        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        """
        df = df.select(StructType.fromDDL(self.schema).names)
        if self.partition_by and not arranged:
            # Produce few, evenly sized files: Spark merges small partitions and splits large ones.
            df = df.hint("rebalance", self.partition_by)
            if self.key:
                # Sorted keys compress better, both on disk and in downstream shuffles.
                df = df.sortWithinPartitions(self.partition_by, *self.key)
        writer = df.write.options(**self.file_format.write_options)
        writer.save(folder, self.file_format.name, "append", self.partition_by)

    def scan(self, spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
        """Read the given folders under ``base`` using the table's schema."""
        schema = StructType.fromDDL(self.schema)
        if not folders:
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            return spark.range(0).select(columns).limit(0)
        reader = spark.read.format(self.file_format.name).schema(schema)
        reader = reader.options(basePath=base, **self.file_format.read_options)
        return reader.load(folders).select(schema.names)


class Store:
    """The tables under ``root`` as of the latest release, plus this instance's unpublished writes.

    Without a ``root``, the store uses scratch space and lives as long as the Spark application.
    Different tables may be written from different threads. ``counters`` are published with them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or create_scratch_folder(spark, "store"))
        self._releases = self.root / "releases"
        self._superseded_at: dict[OwnedFolder, float | None] = {}
        self.reopen()

    def reopen(self) -> None:
        """Load the latest release and discard any unpublished writes."""
        self.release = self._latest_release()
        manifest = (
            json.loads(self._release_file(self.release).read_text())
            if self.release
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self._published = dict(self._folders)
        self.counters: dict[str, int] = manifest.get("counters", {})

    def _release_file(self, release: int) -> Location:
        return self._releases / f"{release:08d}.json"

    def _latest_release(self) -> int:
        """Find the latest release by exponential search, which relies on gapless numbering."""
        name = self._releases.any_name()
        release = int(name.removesuffix(".json")) if name else 0
        step = 1
        while step:
            if self._release_file(release + step).exists():
                release, step = release + step, 2 * step
            else:
                step //= 2
        return release

    @property
    def has_changes(self) -> bool:
        """Whether any table has unpublished changes."""
        return self._folders != self._published

    def __contains__(self, table: Table) -> bool:
        return table.name in self._folders

    def paths(self, table: Table) -> list[str]:
        """Return the paths of a table's data folders, for use by external tools."""
        return [self._path(table, folder) for folder in self._listed(table)]

    def unused_paths(self) -> list[str]:
        """Return the table folders that were superseded, or orphaned by an interrupted job."""
        active_writes = self._writes_in_use()
        return [
            f"{self.root.path}/{name}/{write_name}"
            for name in self._folders
            for write_name in (self.root / name).names()
            if write_name not in active_writes
        ]

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to the given partitions and keys.

        A table that was never written reads as empty. Partitions of a keyed table with upserts
        since their last compaction need a shuffle to deduplicate; all others are plain scans.
        ``keys`` may contain a subset of the key columns.
        """

        def scan(folders: list[str]) -> DataFrame:
            df = self._scan(table, folders)
            if keys is None:
                return df
            return filter_by_keys(
                df, keys, [name for name in table.key if name in keys.columns]
            )

        folders = self._listed(table, partitions)
        uncompacted = self._partitions_with(table, layers=2) if table.key else set()
        df = scan(
            [
                folder
                for folder in folders
                if _parse_partition_value(folder) not in uncompacted
            ]
        )
        if dedup_folders := [
            folder
            for folder in folders
            if _parse_partition_value(folder) in uncompacted
        ]:
            df = df.unionByName(
                get_latest_per_key(scan(dedup_folders), table.key, table.order)
            )
        return df

    def partitions_touched(self, table: Table, df: DataFrame) -> set[str]:
        """Return the table's existing partitions whose values appear in ``df``."""
        existing_partitions = self._partitions_with(table, layers=1)
        if not existing_partitions:
            return existing_partitions
        partition_value = F.col(table.partition_by).cast("string")
        partitions_df = df.select(table.partition_by).distinct().select(partition_value)
        return existing_partitions & {row[0] for row in partitions_df.collect()}

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite a table, or only the given partitions, with ``df``."""
        replaced_folders = set(self._listed(table, partitions))
        kept_folders = [
            folder for folder in self._listed(table) if folder not in replaced_folders
        ]
        self._folders[table.name] = kept_folders + self._write(table, df)

    def withdraw(self, table: Table) -> None:
        """Drop a table from the next release."""
        self._folders.pop(table.name, None)

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` as a new layer, compacting any partition that reaches ``MAX_LAYERS``."""
        self._folders[table.name] = self._listed(table) + self._write(
            table, df, arranged
        )
        for partition in self._partitions_with(table, MAX_LAYERS):
            self._merge_newest(table, self._listed(table, [partition]))

    def _merge_newest(self, table: Table, layers: list[str]) -> None:
        """Compact layers into one, skipping old layers larger than all newer ones combined.

        This keeps write amplification logarithmic, however long a job keeps appending.
        """
        sizes = [
            Location(self.spark, self._path(table, layer)).size() for layer in layers
        ]
        while len(layers) > 2 and sizes[0] > sum(sizes[1:]):
            layers, sizes = layers[1:], sizes[1:]
        df = self._scan(table, layers)
        merged = self._write(
            table, get_latest_per_key(df, table.key, table.order) if table.key else df
        )
        self._folders[table.name] = [
            f for f in self._listed(table) if f not in layers
        ] + merged

    def upsert(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Upsert ``df``, which must be unique on the table's key. Older rows never replace newer.

        This is merge-on-read, so the cost scales with the size of ``df`` rather than the table:
        ``read`` filters out superseded rows and the next compaction removes them.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to update rows by")
        self.append(table, df, arranged)

    def compact(self, table: Table) -> None:
        """Rewrite each partition that has multiple layers as a single layer."""
        if partitions := self._partitions_with(table, layers=2):
            self.replace(table, self.read(table, partitions), partitions)

    def publish(self) -> None:
        """Atomically commit all writes since the last release."""
        release = self.release + 1
        manifest = {
            "release": release,
            "tables": self._folders,
            "counters": self.counters,
        }
        self._releases.add_file(f"{release:08d}.json", json.dumps(manifest, indent=1))
        self.release, self._published = release, dict(self._folders)
        self._remove_own_superseded_writes()

    def _remove_own_superseded_writes(self) -> None:
        """Delete this instance's superseded writes once their retention period has passed.

        This stops a long-running job from accumulating files. Other runs' writes are never deleted.
        """
        active_writes = self._writes_in_use()
        now = time.monotonic()
        for write_folder, superseded_at in list(self._superseded_at.items()):
            if superseded_at is None:
                self._superseded_at[write_folder] = (
                    None if write_folder.name in active_writes else now
                )
            elif now - superseded_at >= GRACE_SECONDS:
                write_folder.remove()
                del self._superseded_at[write_folder]

    def _writes_in_use(self) -> set[str]:
        return {
            folder.split("/")[0]
            for folders in self._folders.values()
            for folder in folders
        }

    def _listed(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        folders = self._folders.get(table.name, [])
        return [
            f
            for f in folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]

    def _partitions_with(self, table: Table, layers: int) -> set[str]:
        layer_counts = Counter(map(_parse_partition_value, self._listed(table)))
        return {
            partition for partition, count in layer_counts.items() if count >= layers
        }

    def _path(self, table: Table, folder: str = "") -> str:
        return f"{self.root.path}/{table.name}/{folder}"

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        return table.scan(
            self.spark, self._path(table), [self._path(table, f) for f in folders]
        )

    def _write(self, table: Table, df: DataFrame, arranged: bool = False) -> list[str]:
        write_folder = (self.root / table.name).add_folder(
            f"write={self.release + 1:08d}"
        )
        self._superseded_at[write_folder] = None
        table.write(df, write_folder.path, arranged)
        if table.partition_by:
            return [
                f"{write_folder.name}/{partition}" for partition in write_folder.names()
            ]
        return [write_folder.name]


def _parse_partition_value(folder: str) -> str:
    """Return the partition value of a manifest entry, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
