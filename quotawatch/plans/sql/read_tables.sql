SELECT row_number() OVER (ORDER BY company_id, snapshot_month) AS snapshot_id,
       company_id, snapshot_month, company_name, city, size_cat,
       sector_id, sector_name, sector_code, total_headcount, saudi_headcount,
       share_bp / 10000 AS saudi_pct, band
FROM snapshots
