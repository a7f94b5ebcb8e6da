"""Calendar month helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_literal(month: date) -> Column:
    """Return a reporting month as a date literal.

    Rejects any day but the first of the month, since it would silently match no rows.
    """
    if month.day != 1:
        raise ValueError(f"a month is named by its first day, not by {month}")
    return F.lit(month.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a timestamp comparable with ``filed_at`` and ``changed_at``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def start_of_month(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def month_number(date_col: Column | str = "snapshot_month") -> Column:
    """Return a month index in which consecutive months differ by one, even across years."""
    return (F.year(date_col) * 12 + F.month(date_col)).cast("bigint")


def shift_month(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)
