"""Parse text lines uploaded by payroll bureaus into typed columns.

The line format is ``company_id,snapshot_month,total_headcount,saudi_headcount``, without quoting.
Whitespace around fields and extra fields are ignored; parsing is otherwise strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotawatch.functions.months import start_of_month
from quotawatch.operators.snapshots import HEADCOUNTS, has_valid_counts

OK = "ok"

# Eighteen digits always fit in a 64-bit integer. Year 0000 is not a valid calendar year.
_NUMBER_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add a ``status`` column and four typed columns, which are null unless the status is ``ok``.

    A rejected line gets the first matching status of ``blank``, ``header``, ``short``,
    ``bad_number``, ``bad_date`` and ``bad_counts``. Malformed lines never raise an error.
    """
    line, fields = F.col("line_text"), F.col("fields")

    def parse_field(index: int, pattern: str, data_type: str) -> Column:
        text = F.get(fields, index)
        return F.when(
            _matches_with_padding(text, pattern),
            F.btrim(text, F.lit(" \t")).try_cast(data_type),
        )

    parsed_cols = {
        "company_id": parse_field(0, _NUMBER_PATTERN, "bigint"),
        "snapshot_month": start_of_month(parse_field(1, _DATE_PATTERN, "date")),
        "total_headcount": parse_field(2, _NUMBER_PATTERN, "bigint"),
        "saudi_headcount": parse_field(3, _NUMBER_PATTERN, "bigint"),
    }
    has_bad_number = F.greatest(
        *[F.col(name).isNull() for name in ["company_id", *HEADCOUNTS]]
    )
    status = (
        F.when(line.isNull() | _matches_with_padding(line, ""), "blank")
        .when(_matches_with_padding(F.get(fields, 0), "company_id"), "header")
        .when(F.size(fields) < len(parsed_cols), "short")
        .when(has_bad_number, "bad_number")
        .when(F.col("snapshot_month").isNull(), "bad_date")
        .when(~has_valid_counts(), "bad_counts")
        .otherwise(OK)
    )
    return (
        uploads.withColumn("fields", F.split(line, ",", len(parsed_cols) + 1))
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in parsed_cols}
        )
        .drop("fields")
    )


def _matches_with_padding(text: Column, pattern: str) -> Column:
    """Check that ``text`` fully matches ``pattern``, ignoring surrounding spaces and tabs.

    The regex avoids the ``$`` anchor, which would accept a trailing newline.
    """
    return text.rlike(rf"\A[ \t]*+{pattern}[ \t]*+\z")
