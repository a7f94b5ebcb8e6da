"""Streaming jobs that maintain lists with at most one row per company."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import month_literal, month_number
from quotawatch.functions.quota import is_below_green, saudi_shortfall
from quotawatch.operators.snapshots import (
    FILING_ORDER,
    HEADCOUNTS,
    SNAPSHOT_KEY,
    classify_bands,
    is_well_formed,
    up_to_month,
)
from quotawatch.sources.scratch import materialize
from quotawatch.sources.store import Store, Table
from quotawatch.streaming.runner import StreamingJobWithRegister


@dataclass(frozen=True)
class Board:
    """A company list maintained by upserts. Rows are soft-deleted by setting ``listed`` to false."""

    store: Store
    name: str
    columns: str

    @property
    def table(self) -> Table:
        schema = f"company_id BIGINT, {self.columns}, listed BOOLEAN, release BIGINT"
        return Table(self.name, schema, key=("company_id",), order=("release",))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the listed companies, optionally filtered to those in ``keys_df``."""
        return (
            self.store.read(self.table, keys=keys_df)
            .filter("listed")
            .drop("listed", "release")
        )

    def change(self, updates_df: DataFrame) -> None:
        release = F.lit(self.store.release + 1).cast("bigint")
        self.store.upsert(self.table, updates_df.withColumn("release", release))


class HireGapBoard(StreamingJobWithRegister):
    """Lists the companies whose latest snapshot is below Green, with the hires each needs.

    Spark's state store holds the latest filing per company and emits only the companies in the
    current micro-batch. Their rows on the board are inserted, updated or soft-deleted.
    """

    name = "hire_gap_board"

    @property
    def board(self) -> Board:
        return Board(
            self.store, self.name, "snapshot_month DATE, band STRING, hire_gap BIGINT"
        )

    def open(self, stream_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("snapshot_month", *FILING_ORDER, *HEADCOUNTS))
        latest_df = (
            stream_df.filter(is_well_formed())
            .groupBy("company_id")
            .agg(latest.alias("newest"))
        )
        return latest_df.select("company_id", "newest.*")

    def absorb(self, batch_df: DataFrame) -> None:
        # Spark commits state as the batch is consumed, so it must be read once and in full.
        updates_df = materialize(batch_df)
        entry = F.struct("snapshot_month", "band", "hire_gap")
        existing_df = self.board.read(updates_df).select(
            "company_id", entry.alias("before")
        )
        self.board.change(
            classify_bands(updates_df, self.companies, self.sectors)
            .withColumns({"hire_gap": saudi_shortfall(), "listed": is_below_green()})
            .join(existing_df, "company_id", "left")
            .filter(~F.col("before").eqNullSafe(F.when(F.col("listed"), entry)))
        )

    def result(self) -> DataFrame:
        return self.board.read()


@dataclass
class OverdueFilers(StreamingJobWithRegister):
    """Lists the registered companies that have no valid filing for ``month``.

    The list is initialised with every company in a known sector. ``last_month`` is the latest
    earlier month that the company filed for, or null if there is none.
    """

    month: date

    @property
    def name(self) -> str:
        return f"overdue_filers_{self.month:%Y_%m}"

    @property
    def board(self) -> Board:
        return Board(self.store, self.name, "last_month DATE, months_behind BIGINT")

    def open(self, stream_df: DataFrame) -> DataFrame:
        if self.board.table not in self.store:
            companies_df = self.companies.join(self.sectors, "sector_id", "left_semi")
            self._record(
                companies_df.withColumn("last_month", F.lit(None).cast("date"))
            )
        return (
            up_to_month(stream_df, self.month)
            .filter(is_well_formed())
            .select(SNAPSHOT_KEY)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        latest_month = F.max("snapshot_month").alias("filed_for")
        latest_df = materialize(batch_df.groupBy("company_id").agg(latest_month))
        is_newer = F.col("last_month").isNull() | (
            F.col("filed_for") > F.col("last_month")
        )
        updates_df = (
            self.board.read(latest_df).join(latest_df, "company_id").filter(is_newer)
        )
        self._record(updates_df.withColumn("last_month", F.col("filed_for")))

    def _record(self, companies_df: DataFrame) -> None:
        months_behind = month_number(month_literal(self.month)) - month_number(
            "last_month"
        )
        status_columns = {
            "months_behind": months_behind,
            "listed": ~months_behind.eqNullSafe(0),
        }
        self.board.change(companies_df.withColumns(status_columns))

    def result(self) -> DataFrame:
        return self.board.read()
