"""Streaming jobs that maintain snapshot tables and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.aggregates import weighted_percent
from quotawatch.functions.quota import band_rank, is_below_green, is_compliant
from quotawatch.incremental import sync_register, merge_snapshots
from quotawatch.operators.filings import (
    repartition_by_company,
    join_register,
    rejected_filings,
)
from quotawatch.operators.latest import get_latest_per_key
from quotawatch.operators.sieve import filter_by_keys
from quotawatch.operators.skew import find_hot_keys
from quotawatch.operators.snapshots import (
    HEADCOUNTS,
    SNAPSHOT_KEY,
    build_banded_snapshots,
    classify_bands,
)
from quotawatch.operators.timelines import adjacent_month_value
from quotawatch.operators.uploads import OK, parse_uploads
from quotawatch.session import run_concurrently
from quotawatch.sources.inputs import COUNTS_SCHEMA
from quotawatch.sources.scratch import materialize
from quotawatch.sources.store import Table
from quotawatch.sources.tables import QUARANTINED_FILINGS, QUARANTINED_LINES, SNAPSHOTS
from quotawatch.streaming.runner import StreamingJobWithRegister
from quotawatch.streaming.state import accumulate_totals

UPLOAD_SNAPSHOTS = Table(
    "upload_snapshots",
    f"{COUNTS_SCHEMA}, band STRING, line_id BIGINT",
    partition_by="snapshot_month",
    key=tuple(SNAPSHOT_KEY),
    order=("line_id",),
)

MONTHLY_TREND = Table(
    "monthly_trend",
    "snapshot_month DATE, num_companies BIGINT, num_compliant BIGINT, "
    "total_workers BIGINT, saudi_workers BIGINT, monthly_saudi_pct DOUBLE",
)

ALERT_EVENTS = Table(
    "alert_events",
    "release BIGINT, event STRING, company_id BIGINT, snapshot_month DATE, "
    "prev_band STRING, band STRING, bands_lost BIGINT, lost_compliance BOOLEAN",
    partition_by="snapshot_month",
)


class SnapshotUpsert(StreamingJobWithRegister):
    """Upserts valid filings into the snapshots table and quarantines invalid ones."""

    name = "snapshot_upsert"

    def open(self, stream_df: DataFrame) -> DataFrame:
        self.companies, self.sectors = sync_register(
            self.store, self.companies, self.sectors
        )
        return stream_df

    def absorb(self, batch_df: DataFrame) -> None:
        self._merge(batch_df)

    def _merge(self, batch_df: DataFrame) -> DataFrame:
        """Merge a micro-batch into the store and return the inserted or updated snapshots."""
        store = self.store
        register = (self.companies, self.sectors)
        hot_keys = find_hot_keys(batch_df, "company_id")
        snapshots_df = build_banded_snapshots(
            repartition_by_company(batch_df, hot_keys), *register
        )
        upserted_df, _ = run_concurrently(
            store.spark,
            lambda: merge_snapshots(store, snapshots_df),
            lambda: store.upsert(
                QUARANTINED_FILINGS, rejected_filings(batch_df, *register, hot_keys)
            ),
        )
        return upserted_df

    def result(self) -> DataFrame:
        snapshots_df = self.store.read(SNAPSHOTS)
        return snapshots_df.select(
            *SNAPSHOT_KEY, "filing_id", *HEADCOUNTS, "saudi_pct", "band"
        )


class UploadBands(StreamingJobWithRegister):
    """Classifies the latest valid line per company and month, and quarantines invalid lines raw."""

    name = "upload_bands"
    feed = "headcount_uploads"

    def absorb(self, batch_df: DataFrame) -> None:
        is_ok = F.col("status") == OK
        parsed_df = materialize(parse_uploads(batch_df))
        valid_df = parsed_df.filter(is_ok).select(*SNAPSHOT_KEY, *HEADCOUNTS, "line_id")
        latest_df = get_latest_per_key(valid_df, SNAPSHOT_KEY, ["line_id"])
        banded_df = classify_bands(latest_df, self.companies, self.sectors)
        run_concurrently(
            self.store.spark,
            lambda: self.store.upsert(UPLOAD_SNAPSHOTS, banded_df),
            lambda: self.store.upsert(QUARANTINED_LINES, self._refused(parsed_df)),
        )

    def _refused(self, parsed_df: DataFrame) -> DataFrame:
        status = F.coalesce(F.nullif("status", F.lit(OK)), "register_fault")
        joined_df = join_register(parsed_df, self.companies, self.sectors)
        return joined_df.withColumn("status", status).dropna(subset="status")

    def result(self) -> DataFrame:
        snapshots_df = self.store.read(UPLOAD_SNAPSHOTS)
        return snapshots_df.select(*SNAPSHOT_KEY, "line_id", *HEADCOUNTS, "band")


class MonthlyTrend(SnapshotUpsert):
    """Maintains monthly totals. A correction retracts the replaced snapshot's contribution."""

    name = "monthly_trend"

    def open(self, stream_df: DataFrame) -> DataFrame:
        super().open(stream_df)
        if SNAPSHOTS in self.store:
            # A batch load may have changed the snapshots since this job last ran.
            self._write(
                accumulate_totals(
                    "snapshot_month", _monthly_deltas(self.store.read(SNAPSHOTS))
                )
            )
        return stream_df

    def absorb(self, batch_df: DataFrame) -> None:
        deltas_df = _monthly_deltas(self._merge(batch_df), F.col("old"))
        self._write(
            accumulate_totals(
                "snapshot_month", deltas_df, self.store.read(MONTHLY_TREND)
            )
        )

    def _write(self, totals_df: DataFrame) -> None:
        trend_df = totals_df.withColumn("monthly_saudi_pct", weighted_percent(2))
        self.store.replace(MONTHLY_TREND, trend_df)

    def result(self) -> DataFrame:
        return self.store.read(MONTHLY_TREND)


def _snapshot_metrics(snapshot: Column) -> dict[str, Column]:
    """Return a snapshot's contribution to each monthly total, or zeros if it is null."""
    metrics = {
        "num_companies": snapshot.isNotNull(),
        "num_compliant": is_compliant(snapshot["band"]),
        "total_workers": snapshot["total_headcount"],
        "saudi_workers": snapshot["saudi_headcount"],
    }
    return {
        name: F.zeroifnull(metric.cast("bigint")) for name, metric in metrics.items()
    }


def _monthly_deltas(
    snapshots_df: DataFrame, old_snapshot: Column | None = None
) -> DataFrame:
    """Return each snapshot's monthly metrics minus those of the ``old_snapshot`` it replaces."""
    new_metrics = _snapshot_metrics(F.struct(*HEADCOUNTS, "band"))
    old_metrics = (
        dict.fromkeys(new_metrics, 0)
        if old_snapshot is None
        else _snapshot_metrics(old_snapshot)
    )
    deltas = [
        (new_metrics[name] - old_metrics[name]).alias(name) for name in new_metrics
    ]
    return snapshots_df.select("snapshot_month", *deltas)


class DowngradeAlerts(SnapshotUpsert):
    """Logs an alert for each month-over-month band downgrade, and any later change to that alert.

    A late filing for either month can raise, change or withdraw an alert. The event log is
    append-only, so downstream systems can consume it incrementally by ``release``.
    """

    name = "downgrade_alerts"

    def open(self, stream_df: DataFrame) -> DataFrame:
        super().open(stream_df)
        if SNAPSHOTS in self.store:
            # A batch load may have changed the snapshots since this job last ran.
            self._log(
                _find_downgrades(self.store.read(SNAPSHOTS)),
                self.store.read(ALERT_EVENTS),
            )
        return stream_df

    def absorb(self, batch_df: DataFrame) -> None:
        store = self.store
        upserted_df = self._merge(batch_df)

        def get_month_partitions(*offsets: int) -> set[str]:
            shifted = F.explode(
                F.array([F.add_months("snapshot_month", offset) for offset in offsets])
            )
            months_df = upserted_df.select("snapshot_month").distinct()
            return store.partitions_touched(
                SNAPSHOTS, months_df.select(shifted.alias("snapshot_month"))
            )

        # Filtering by company lets the key lookup and the previous-month comparison share one
        # shuffle. A company's unchanged months already match the log, so they produce no events.
        scan_months = get_month_partitions(-1, 0, 1)
        alert_months = get_month_partitions(0, 1)
        company_ids_df = materialize(upserted_df.select("company_id").distinct())
        downgrades_df = _find_downgrades(
            store.read(SNAPSHOTS, scan_months, company_ids_df)
        )
        log_df = filter_by_keys(
            store.read(ALERT_EVENTS, alert_months), company_ids_df, ["company_id"]
        )
        self._log(
            downgrades_df.filter(
                F.col("snapshot_month").cast("string").isin(alert_months)
            ),
            log_df,
        )

    def _log(self, downgrades_df: DataFrame, log_df: DataFrame) -> None:
        """Append the events that reconcile the alerts in ``log_df`` with ``downgrades_df``."""
        old = F.col("old")
        new = F.col("new")
        bands = F.struct("prev_band", "band")
        active_df = _active_alerts(log_df).select(*SNAPSHOT_KEY, bands.alias("old"))
        joined_df = active_df.join(
            downgrades_df.select(*SNAPSHOT_KEY, bands.alias("new")),
            SNAPSHOT_KEY,
            "full",
        )
        event = (
            F.when(old.isNull(), "raised")
            .when(new.isNull(), "withdrawn")
            .otherwise("changed")
        )
        events_df = (
            joined_df.filter(~old.eqNullSafe(new))
            .withColumn("fall", F.coalesce(new, old))
            .select(event.alias("event"), *SNAPSHOT_KEY, "fall.*")
            .withColumn("release", F.lit(self.store.release + 1).cast("bigint"))
            .withColumn("bands_lost", band_rank("band") - band_rank("prev_band"))
            .withColumn(
                "lost_compliance", is_compliant("prev_band") & is_below_green("band")
            )
        )
        self.store.append(ALERT_EVENTS, events_df)

    def result(self) -> DataFrame:
        return _active_alerts(self.store.read(ALERT_EVENTS))


def _find_downgrades(snapshots_df: DataFrame) -> DataFrame:
    with_prev_band_df = snapshots_df.withColumn(
        "prev_band", adjacent_month_value("band", -1)
    )
    return with_prev_band_df.filter(band_rank("band") > band_rank("prev_band"))


def _active_alerts(events_df: DataFrame) -> DataFrame:
    latest_df = get_latest_per_key(events_df, SNAPSHOT_KEY, ["release"])
    return latest_df.filter(F.col("event") != "withdrawn").drop("release", "event")
