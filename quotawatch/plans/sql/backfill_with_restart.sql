SELECT date_trunc('month', filing.snapshot_month)::DATE AS load_month,
       count(*) AS filings_read,
       count(*) - count(valid_filings.band) AS filings_rejected,
       count(valid_filings.band) - count(snapshots.band) AS filings_superseded,
       count(snapshots.band) AS snapshots_stored,
       coalesce(sum(snapshots.total), 0)::BIGINT AS total_workers
FROM (SELECT DISTINCT filing_id, snapshot_month FROM headcounts) filing
LEFT JOIN valid_filings USING (filing_id)
LEFT JOIN snapshots USING (filing_id)
WHERE filing.snapshot_month IS NOT NULL
GROUP BY 1
