SELECT company_id, company_name, city, sector_name,
       history[-1].band AS latest_band, coalesce(history, []) AS history
FROM companies
LEFT JOIN sectors USING (sector_id)
LEFT JOIN (SELECT company_id,
                  list(struct_pack(snapshot_month, total_headcount, saudi_headcount, band)
                       ORDER BY snapshot_month) AS history
           FROM snapshots GROUP BY company_id) USING (company_id)
