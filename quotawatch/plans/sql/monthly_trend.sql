SELECT snapshot_month, sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
       (20000 * sum(saudi) + sum(total)) // (2 * sum(total)) / 100 AS monthly_saudi_pct
FROM snapshots
GROUP BY snapshot_month
