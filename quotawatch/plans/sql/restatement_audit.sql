WITH originals AS (
    SELECT *, count(*) OVER (PARTITION BY company_id, snapshot_month) AS filings
    FROM valid_filings
    QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                               ORDER BY filed_at, filing_id) = 1
)
SELECT snapshot_month, count(*) AS num_snapshots,
       count(*) FILTER (filings > 1) AS num_refiled,
       count(*) FILTER (latest.band_rank < originals.band_rank) AS num_band_raised,
       count(*) FILTER (latest.band_rank > originals.band_rank) AS num_band_lowered,
       count(*) FILTER (latest.band_rank <= 3 AND originals.band_rank > 3) AS num_became_compliant,
       sum(latest.saudi - originals.saudi)::BIGINT AS net_saudi_change
FROM snapshots latest JOIN originals USING (company_id, snapshot_month)
GROUP BY snapshot_month
