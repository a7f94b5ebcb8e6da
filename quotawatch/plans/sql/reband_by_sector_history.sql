SELECT company_id, snapshot_month,
       snapshots.sector_id AS old_sector_id, amended.sector_id AS new_sector_id, band AS old_band,
       CASE WHEN band = 'Platinum' THEN band
            WHEN saudi / total >= amended.high_green_threshold THEN 'High Green'
            WHEN saudi / total >= amended.green_threshold THEN 'Green'
            WHEN saudi / total >= amended.yellow_threshold THEN 'Yellow'
            ELSE 'Red' END AS new_band
FROM snapshots
JOIN (SELECT * FROM company_updates JOIN sectors USING (sector_id)) amended USING (company_id)
WHERE change_type = 'upsert' AND changed_at < snapshot_month + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                           ORDER BY changed_at DESC, update_id DESC) = 1
    AND new_sector_id <> old_sector_id
