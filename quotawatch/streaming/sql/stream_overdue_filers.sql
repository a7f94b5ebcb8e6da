SELECT company_id, last_month, date_diff('month', last_month, DATE '2023-12-01') AS months_behind
FROM placed_companies
ANTI JOIN report_month USING (company_id)
LEFT JOIN (SELECT company_id, max(snapshot_month) AS last_month FROM valid_filings
           WHERE snapshot_month < DATE '2023-12-01' GROUP BY company_id) USING (company_id)
