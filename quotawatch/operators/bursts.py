"""Sessionize filings into bursts: runs of one company's filings at most a given gap apart.

Time is bucketed into fixed slots as long as the gap. Filings in the same slot always belong to the
same burst, so they are pre-aggregated per slot before any join or sort. This reduces a company
that files all day to a few dozen rows per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import div
from quotawatch.functions.months import start_of_day

# Origin of a burst segment. Also the sort order for segments with the same start time.
_KNOWN_BURST, _EARLIER_FILINGS, _NEW_FILINGS = range(3)


def drop_superseded_bursts(burst_log: DataFrame) -> DataFrame:
    """Drop the entries in a log of ``extend_bursts`` output that another entry contains."""
    company_window = Window.partitionBy("company_id").orderBy(
        "first_filed_at", F.desc("num_filings")
    )
    max_prior_end = F.max("last_filed_at").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = F.coalesce(F.col("last_filed_at") <= max_prior_end, F.lit(False))
    return (
        burst_log.withColumn("taken_in", is_superseded)
        .filter(~F.col("taken_in"))
        .drop("taken_in")
    )


def extend_bursts(
    new_filings: DataFrame,
    earlier_filings: DataFrame,
    burst_log: DataFrame,
    gap: timedelta,
) -> DataFrame:
    """Return the complete bursts of two or more filings that include any of ``new_filings``.

    ``earlier_filings`` must contain at least the earlier filings within ``gap`` of a new one.
    ``burst_log`` is this function's accumulated output for all earlier filings.
    """
    new_slots = _aggregate_by_time_slot(new_filings, gap)
    nearby_slot = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
        "slot"
    )
    earlier_slots = _aggregate_by_time_slot(earlier_filings, gap).join(
        new_slots.select("company_id", nearby_slot), ["company_id", "slot"], "left_semi"
    )
    filers = new_filings.select("company_id").distinct()
    known_bursts = drop_superseded_bursts(
        burst_log.join(filers, "company_id", "left_semi")
    )
    segments = (
        known_bursts.withColumn("origin", F.lit(_KNOWN_BURST))
        .unionByName(
            earlier_slots.drop("slot").withColumn("origin", F.lit(_EARLIER_FILINGS))
        )
        .unionByName(new_slots.drop("slot").withColumn("origin", F.lit(_NEW_FILINGS)))
    )

    origin = F.col("origin")
    start = F.col("first_filed_at")
    end = F.col("last_filed_at")
    company_window = Window.partitionBy("company_id").orderBy(start, origin)
    preceding_window = company_window.rowsBetween(Window.unboundedPreceding, -1)
    in_known_burst = start <= F.max(F.when(origin == _KNOWN_BURST, end)).over(
        preceding_window
    )
    already_counted = (origin == _EARLIER_FILINGS) & in_known_burst
    return (
        segments.withColumns(
            {
                "after_pause": start - F.max(end).over(preceding_window) > F.lit(gap),
                "num_filings": F.when(already_counted, 0).otherwise(
                    F.col("num_filings")
                ),
            }
        )
        .withColumn("burst", F.count_if("after_pause").over(company_window))
        .groupBy("company_id", "burst")
        .agg(
            F.min(start).alias("first_filed_at"),
            F.max(end).alias("last_filed_at"),
            F.sum("num_filings").alias("num_filings"),
            F.min("min_saudi").alias("min_saudi"),
            F.max("max_saudi").alias("max_saudi"),
            F.bool_or(origin == _NEW_FILINGS).alias("grew"),
        )
        .filter(F.col("grew") & (F.col("num_filings") >= 2))
        .drop("burst", "grew")
    )


def _aggregate_by_time_slot(filings: DataFrame, gap: timedelta) -> DataFrame:
    slot = div(F.col("filed_at") - start_of_day(date.min), F.lit(gap))
    return filings.groupBy("company_id", slot.alias("slot")).agg(
        F.min("filed_at").alias("first_filed_at"),
        F.max("filed_at").alias("last_filed_at"),
        F.count("*").alias("num_filings"),
        F.min("saudi_headcount").alias("min_saudi"),
        F.max("saudi_headcount").alias("max_saudi"),
    )
