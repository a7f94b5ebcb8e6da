"""The three reporting tables, with helpers to ingest them and to read and write them in a store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.quota import PLATINUM_FLOOR
from quotawatch.operators.snapshots import (
    FILING_ORDER,
    HEADCOUNTS,
    SNAPSHOT_KEY,
    assign_snapshot_ids,
    build_banded_snapshots,
    with_register,
)
from quotawatch.session import run_concurrently
from quotawatch.sources.inputs import COUNTS_SCHEMA, conform_to_schema
from quotawatch.sources.scratch import materialize
from quotawatch.sources.store import Store
from quotawatch.sources.tables import APPLIED_UPDATES, COMPANIES, SECTORS, SNAPSHOTS

LAST_SNAPSHOT_ID = "last_snapshot_id"

_TABLES = (SECTORS, COMPANIES, SNAPSHOTS)
_FILING_SCHEMA = f"filing_id BIGINT, {COUNTS_SCHEMA}, filed_at TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Database:
    """The reporting data model: ``sectors 1--* companies 1--* monthly_snapshots``."""

    sectors: DataFrame
    companies: DataFrame
    monthly_snapshots: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The three tables, keyed by name."""
        return {table.name: getattr(self, table.name) for table in _TABLES}

    @property
    def snapshots(self) -> DataFrame:
        """The snapshots joined to their company and sector, as the operators expect."""
        return with_register(self.monthly_snapshots, self.companies, self.sectors)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def to_storage_schema(snapshots: DataFrame) -> DataFrame:
    """Project snapshots to the stored table's schema, with a null ``snapshot_id``."""
    null_id = F.lit(None).cast("bigint").alias("snapshot_id")
    return snapshots.select(
        null_id, *SNAPSHOT_KEY, *HEADCOUNTS, "saudi_pct", "band", *FILING_ORDER
    )


def ingest_tables(
    headcounts: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    platinum_floor: float = PLATINUM_FLOOR,
) -> Database:
    """Build the tables from raw DataFrames of any Spark source, such as Parquet, CSV, JSON or JDBC.

    Columns are cast to the expected schemas and extra columns are dropped. Each snapshot is
    assigned an id, a Saudi share and a band.
    """
    sectors = conform_to_schema(sectors, SECTORS.schema)
    companies = conform_to_schema(companies, COMPANIES.schema)
    snapshots = build_banded_snapshots(
        conform_to_schema(headcounts, _FILING_SCHEMA),
        companies,
        sectors,
        platinum_floor,
    )
    staged_df = materialize(to_storage_schema(snapshots), "zstd")
    return Database(sectors, companies, assign_snapshot_ids(staged_df))


def refresh_tables(database: Database, store: Store) -> None:
    """Atomically replace the three stored tables, so readers never see a mix of old and new."""
    writes = [
        partial(store.replace, table, database.tables[table.name]) for table in _TABLES
    ]
    run_concurrently(store.spark, *writes)
    store.counters.pop(LAST_SNAPSHOT_ID, None)
    store.withdraw(APPLIED_UPDATES)
    store.publish()


def read_tables(store: Store) -> Database:
    """Read the three tables from the same release of the store."""
    if missing := [table.name for table in _TABLES if table not in store]:
        raise LookupError(
            f"{store.root.path} holds no {', '.join(missing)}; load it first"
        )
    return Database(*map(store.read, _TABLES))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table, including empty ones."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
