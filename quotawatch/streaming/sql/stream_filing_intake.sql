SELECT filing.filed_at::DATE AS filing_day, count(*) AS num_filings,
       count(band) AS num_valid, count(*) - count(band) AS num_rejected,
       count(*) FILTER (filing.filed_at >= snapshot_month + INTERVAL 2 MONTH) AS num_late
FROM (SELECT DISTINCT filing_id, filed_at FROM headcounts) filing
LEFT JOIN valid_filings USING (filing_id)
GROUP BY filing_day
