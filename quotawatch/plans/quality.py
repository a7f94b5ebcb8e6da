"""Data quality jobs that validate the inputs and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawatch.operators import filings, validation
from quotawatch.operators.uploads import OK, parse_uploads
from quotawatch.plans.common import publish
from quotawatch.sources.inputs import read_core, read_input
from quotawatch.sources.scratch import materialize, scratch_scope
from quotawatch.sources.tables import (
    ACCEPTED_FILINGS,
    QUARANTINED_FILINGS,
    QUARANTINED_LINES,
    UPLOADED_HEADCOUNTS,
)

_VALUE_COLUMNS = ["company_id", "snapshot_month", "total_headcount", "saudi_headcount"]


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each validation rule in the three raw tables."""
    return validation.validate_tables(*read_core(spark, data_dir))


def classify_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's share, band, rank and status, even if it cannot be assigned a band."""
    return filings.classify_filings(*read_core(spark, data_dir))


def quarantine_filings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split filings into accepted and quarantined tables; return quarantined rows with reasons."""
    with scratch_scope():
        validated = materialize(filings.validate_filings(*read_core(spark, data_dir)))
        is_valid = F.col("reason").isNull()
        _, quarantined = publish(
            spark,
            store_dir,
            (ACCEPTED_FILINGS, validated.filter(is_valid)),
            (QUARANTINED_FILINGS, validated.filter(~is_valid)),
        )
    return quarantined.select("filing_id", *_VALUE_COLUMNS, "reason")


def ingest_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store valid upload lines as typed rows and quarantine the rest as raw text.

    Returns the status of every line.
    """
    with scratch_scope():
        lines = materialize(
            parse_uploads(read_input(spark, data_dir, "headcount_uploads"))
        )
        is_ok = F.col("status") == OK
        accepted, quarantined = publish(
            spark,
            store_dir,
            (UPLOADED_HEADCOUNTS, lines.filter(is_ok)),
            (QUARANTINED_LINES, lines.filter(~is_ok)),
        )
    return (
        accepted.withColumn("status", F.lit(OK))
        .unionByName(quarantined, allowMissingColumns=True)
        .select("line_id", "file_name", "status", *_VALUE_COLUMNS)
    )
