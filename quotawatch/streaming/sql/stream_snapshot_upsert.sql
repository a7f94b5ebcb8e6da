SELECT company_id, snapshot_month, filing_id, total_headcount, saudi_headcount,
       share_bp / 10000 AS saudi_pct, band
FROM snapshots
