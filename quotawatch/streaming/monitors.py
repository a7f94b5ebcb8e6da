"""Streaming jobs that monitor filing activity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import month_number, start_of_month
from quotawatch.operators.bursts import extend_bursts, drop_superseded_bursts
from quotawatch.operators.filings import intake_by_day
from quotawatch.operators.snapshots import FILING_ORDER, HEADCOUNTS, SNAPSHOT_KEY
from quotawatch.session import run_concurrently
from quotawatch.sources.scratch import materialize
from quotawatch.sources.store import Table
from quotawatch.streaming.runner import StreamingJobWithRegister, StreamingJob
from quotawatch.streaming.state import accumulate_totals, deduplicate_filings

DAILY_INTAKE = Table(
    "daily_intake",
    "filing_day DATE, num_filings BIGINT, num_valid BIGINT, num_rejected BIGINT, num_late BIGINT",
)

COUNTED_FILINGS = Table(
    "counted_filings", "filing_id BIGINT, filed_month DATE", partition_by="filed_month"
)

_FILING = "filing_id BIGINT, company_id BIGINT, saudi_headcount BIGINT, filed_at TIMESTAMP_NTZ"
_BURST = (
    "company_id BIGINT, first_filed_at TIMESTAMP_NTZ, last_filed_at TIMESTAMP_NTZ, "
    "num_filings BIGINT, min_saudi BIGINT, max_saudi BIGINT"
)


class FilingIntake(StreamingJobWithRegister):
    """Maintains daily counts of total, valid, rejected and late filings, ignoring duplicates."""

    name = "filing_intake"

    def absorb(self, batch_df: DataFrame) -> None:
        store = self.store
        filings_df = batch_df.select(*SNAPSHOT_KEY, *HEADCOUNTS, *FILING_ORDER)
        new_filings_df = materialize(
            deduplicate_filings(store, COUNTED_FILINGS, filings_df)
        )
        counts_df = intake_by_day(new_filings_df, self.companies, self.sectors)
        totals_df = accumulate_totals("filing_day", counts_df, store.read(DAILY_INTAKE))
        run_concurrently(
            store.spark,
            lambda: store.append(COUNTED_FILINGS, new_filings_df),
            lambda: store.replace(DAILY_INTAKE, totals_df),
        )

    def result(self) -> DataFrame:
        return self.store.read(DAILY_INTAKE)


@dataclass
class RefilingBursts(StreamingJob):
    """Sessionizes each company's filings into bursts of two or more, at most ``gap`` apart.

    Each micro-batch logs the bursts it started, extended or merged to every month partition they
    span, so a batch only has to read the months around its own filings. The result excludes entries
    superseded by a later, longer burst. Each ``gap`` value has its own tables and checkpoint.
    """

    gap: timedelta = timedelta(minutes=30)

    @property
    def name(self) -> str:
        return f"refiling_bursts_{self.gap.total_seconds():.15g}s"

    @property
    def filings(self) -> Table:
        return Table(
            f"{self.name}_filings", f"{_FILING}, filed_month DATE", "filed_month"
        )

    @property
    def log(self) -> Table:
        key = ("company_id", "first_filed_at", "filed_month")
        return Table(
            self.name,
            f"{_BURST}, filed_month DATE",
            "filed_month",
            key,
            ("num_filings",),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        store, gap = self.store, F.lit(self.gap)
        with_company_df = batch_df.dropna(subset="company_id")
        filings_df = with_company_df.select(
            "company_id", "saudi_headcount", *FILING_ORDER
        )
        new_filings_df = materialize(
            deduplicate_filings(store, self.filings, filings_df)
        )
        months_df = new_filings_df.select(
            _explode_months(F.col("filed_at") - gap, F.col("filed_at") + gap)
        )
        months = store.partitions_touched(self.filings, months_df)
        bursts_df = store.read(self.log, months).drop("filed_month")
        updates_df = extend_bursts(
            new_filings_df, store.read(self.filings, months), bursts_df, self.gap
        )
        burst_months = _explode_months(F.col("first_filed_at"), F.col("last_filed_at"))
        run_concurrently(
            store.spark,
            lambda: store.append(self.filings, new_filings_df),
            lambda: store.upsert(self.log, updates_df.select("*", burst_months)),
        )

    def result(self) -> DataFrame:
        return drop_superseded_bursts(self.store.read(self.log).drop("filed_month"))


def _explode_months(start: Column, end: Column) -> Column:
    """Generate one ``filed_month`` row for each month from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(
        F.lit(0), (month_number(end) - month_number(start)).cast("int")
    )
    months = F.transform(
        offsets, lambda offset: F.add_months(start_of_month(start), offset)
    )
    return F.explode(months).alias("filed_month")
