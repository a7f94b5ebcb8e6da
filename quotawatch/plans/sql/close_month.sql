SELECT snapshot_month, band, count(*) AS num_companies,
       sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers
FROM snapshots
WHERE snapshot_month <= DATE '2023-12-01'
GROUP BY snapshot_month, band
