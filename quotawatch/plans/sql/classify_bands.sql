SELECT company_id, snapshot_month, sector_id, total_headcount, saudi_headcount, band
FROM snapshots
