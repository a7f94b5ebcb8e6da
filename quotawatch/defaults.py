"""Default reporting dates, which callers can override per job."""

from datetime import date

REPORT_YEAR = 2023
START_MONTH = date(REPORT_YEAR, 1, 1)
PREVIOUS_MONTH = date(REPORT_YEAR, 11, 1)
REPORT_MONTH = date(REPORT_YEAR, 12, 1)

# Last month of forecast training data; the following three months are held out.
FORECAST_ORIGIN = date(REPORT_YEAR, 9, 1)

# Filings on or after this date count as late for the report year.
LATE_FILING_CUTOFF = date(REPORT_YEAR + 1, 1, 1)
