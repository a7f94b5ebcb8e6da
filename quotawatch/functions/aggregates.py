"""Aggregate expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotawatch.functions.arithmetic import percent


def sum_or_zero(column: Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_variation(column: Column | str) -> Column:
    """Return whether the group has more than one distinct value.

    Compares max and min because a floating-point variance is rarely exactly zero.
    """
    return F.max(column) > F.min(column)


def staff_totals() -> list[Column]:
    """Return the ``total_workers`` and ``saudi_workers`` aggregates.

    Headcounts are point-in-time values, so only sum them within a single month.
    """
    return [
        F.sum("total_headcount").alias("total_workers"),
        F.sum("saudi_headcount").alias("saudi_workers"),
    ]


def weighted_percent(decimal_places: int) -> Column:
    """Compute the headcount-weighted Saudi percentage from the ``staff_totals`` columns."""
    return percent(F.col("saudi_workers"), F.col("total_workers"), decimal_places)
