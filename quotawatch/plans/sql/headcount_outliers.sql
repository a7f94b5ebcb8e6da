SELECT company_id, snapshot_month, total_headcount, median_total,
       if(total > median_total, 'high', 'low') AS direction
FROM snapshots
JOIN (SELECT company_id, median(total_headcount)::DOUBLE AS median_total
      FROM snapshots GROUP BY company_id HAVING count(*) >= 3) USING (company_id)
WHERE total >= 3 * median_total OR 3 * total <= median_total
