"""Definitions of the tables published by the batch jobs."""

from __future__ import annotations

from uuid import uuid4

from quotawatch.sources.inputs import COUNTS_SCHEMA, SCHEMAS
from quotawatch.sources.store import FileFormat, Table

SECTORS = Table("sectors", SCHEMAS["sectors"])

COMPANIES = Table("companies", SCHEMAS["companies"])

# A full load assigns snapshot ids from 1. Ids are stable across corrections until the next one.
SNAPSHOTS = Table(
    "monthly_snapshots",
    f"snapshot_id BIGINT, {COUNTS_SCHEMA}, saudi_pct DOUBLE, band STRING, "
    "filed_at TIMESTAMP_NTZ, filing_id BIGINT",
    partition_by="snapshot_month",
    key=("company_id", "snapshot_month"),
    order=("filed_at", "filing_id", "snapshot_id"),
    file_format=FileFormat(write_options={"compression": "zstd"}),
)

VIOLATIONS = Table("violations", "table_name STRING, rule STRING, violations BIGINT")

ACCEPTED_FILINGS = Table("accepted_filings", SCHEMAS["headcounts"])

QUARANTINED_FILINGS = Table(
    "quarantined_filings",
    f"{SCHEMAS['headcounts']}, reason STRING",
    key=("filing_id",),
    order=("reason",),
)

SNAPSHOT_CHANGES = Table(
    "snapshot_changes",
    "company_id BIGINT, snapshot_month DATE, merge_action STRING, "
    "old_total BIGINT, old_saudi BIGINT, old_band STRING, "
    "new_total BIGINT, new_saudi BIGINT, new_band STRING",
)

LOAD_LEDGER = Table(
    "load_ledger",
    "load_month DATE, filings_read BIGINT, filings_rejected BIGINT, filings_superseded BIGINT, "
    "snapshots_stored BIGINT, total_workers BIGINT",
)

UPLOADED_HEADCOUNTS = Table(
    "uploaded_headcounts", f"line_id BIGINT, file_name STRING, {COUNTS_SCHEMA}"
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    f"{SCHEMAS['headcount_uploads']}, status STRING",
    key=("line_id",),
    order=("status",),
)

# The latest update per company that has been merged into the stored register.
APPLIED_UPDATES = Table("applied_updates", SCHEMAS["company_updates"])

QUARANTINED_UPDATES = Table(
    "quarantined_updates",
    f"{SCHEMAS['company_updates']}, reason STRING",
    key=("update_id",),
    order=("reason",),
)

COMPANY_HISTORY = Table(
    "company_history",
    "company_id BIGINT, version_no BIGINT, company_name STRING, city STRING, sector_id BIGINT, "
    "size_cat STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
)

RESTATED_SNAPSHOTS = Table(
    "restated_snapshots",
    f"{COUNTS_SCHEMA}, saudi_pct DOUBLE, revision_id BIGINT, old_band STRING, new_band STRING",
    partition_by="snapshot_month",
)

NONCOMPLIANCE_SKETCHES = Table(
    "noncompliance_sketches",
    "sector_id BIGINT, quarter_start DATE, appearances BIGINT, companies BINARY",
)

# Null is written as an empty field and an empty string as "". Spark's CSV reader conflates the two
# unless nullValue is non-empty, so it is set to a random sentinel that no field will match.
_CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
SPREADSHEET_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        # With the default value, the reader drops NUL characters in quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
)

JSON_LINES = FileFormat(
    "json",
    write_options={"encoding": "UTF-8", "ignoreNullFields": "false"},
    read_options={"mode": "FAILFAST"},
)

BAND_ROSTERS = Table(
    "band_rosters",
    "company_id BIGINT, band STRING, company_name STRING, city STRING, sector_name STRING, "
    "total_headcount BIGINT, saudi_headcount BIGINT",
    partition_by="band",
    file_format=SPREADSHEET_CSV,
)

COMPANY_DOCUMENTS = Table(
    "company_histories",
    "company_id BIGINT, company_name STRING, city STRING, sector_name STRING, latest_band STRING, "
    "history ARRAY<STRUCT<snapshot_month: DATE, total_headcount: BIGINT, "
    "saudi_headcount: BIGINT, band: STRING>>",
    file_format=JSON_LINES,
)
