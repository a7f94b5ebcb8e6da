SELECT DISTINCT filing_id, company_id, snapshot_month, total_headcount, saudi_headcount,
       CASE WHEN company_id IS NULL OR snapshot_month IS NULL
                 OR total_headcount IS NULL OR saudi_headcount IS NULL THEN 'missing_value'
            WHEN day(snapshot_month) <> 1 THEN 'bad_month'
            WHEN total_headcount <= 0 OR saudi_headcount < 0
                 OR saudi_headcount > total_headcount THEN 'bad_counts'
            WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
            ELSE 'unknown_sector' END AS reason
FROM headcounts ANTI JOIN valid_filings USING (filing_id)
