SELECT row_number() OVER (ORDER BY company_id, snapshot_month) AS snapshot_id,
       company_id, snapshot_month
FROM snapshots
