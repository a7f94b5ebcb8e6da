SELECT company_id, size_cat, measured_size, total_headcount,
       count(*) OVER (PARTITION BY company_id, measured_size) AS months_at_size
FROM (SELECT *, CASE WHEN total >= 500 THEN 'Large' WHEN total >= 50 THEN 'Medium'
                     ELSE 'Small' END AS measured_size
      FROM snapshots)
QUALIFY snapshot_month = DATE '2023-12-01' AND size_cat IS DISTINCT FROM measured_size
