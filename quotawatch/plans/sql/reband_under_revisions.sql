SELECT company_id, snapshot_month, revision_id, band AS old_band,
       CASE WHEN band = 'Platinum' THEN band
            WHEN saudi / total >= revision.high_green_threshold THEN 'High Green'
            WHEN saudi / total >= revision.green_threshold THEN 'Green'
            WHEN saudi / total >= revision.yellow_threshold THEN 'Yellow'
            ELSE 'Red' END AS new_band
FROM snapshots JOIN threshold_revisions revision USING (sector_id)
WHERE effective_month <= snapshot_month
  AND (revision.size_cat IS NULL OR revision.size_cat = snapshots.size_cat)
QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                           ORDER BY effective_month DESC, revision_id DESC) = 1
    AND new_band <> old_band
