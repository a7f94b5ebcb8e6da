SELECT company_id, snapshot_month, band, needed - saudi_headcount AS hire_gap
FROM snapshots
QUALIFY month_no = max(month_no) OVER (PARTITION BY company_id) AND band_rank > 3
