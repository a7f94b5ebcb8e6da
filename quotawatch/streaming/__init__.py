"""Structured Streaming jobs that update results incrementally as filings arrive.

Corrections can arrive months late and must still be applied, so no job uses a watermark. Unbounded
state is therefore kept in the job's store, partitioned by month: a micro-batch writes only its own
rows and scans only the affected months.

Each micro-batch is committed atomically as one release, and processing is idempotent. A job can
therefore be stopped at any point and restarted without data loss or duplicates.
"""
