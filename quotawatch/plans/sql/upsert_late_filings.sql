WITH stored AS (
    SELECT * FROM valid_filings WHERE filed_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                               ORDER BY filed_at DESC, filing_id DESC) = 1
)
SELECT company_id, snapshot_month, if(stored.band IS NULL, 'inserted', 'updated') AS merge_action,
       stored.total_headcount AS old_total, stored.saudi_headcount AS old_saudi,
       stored.band AS old_band,
       merged.total_headcount AS new_total, merged.saudi_headcount AS new_saudi,
       merged.band AS new_band
FROM snapshots merged LEFT JOIN stored USING (company_id, snapshot_month)
WHERE stored.total IS DISTINCT FROM merged.total OR stored.saudi IS DISTINCT FROM merged.saudi
