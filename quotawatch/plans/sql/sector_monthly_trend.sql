WITH months AS (
    SELECT sector_id, snapshot_month, month_no,
           sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
           (20000 * sum(saudi) + sum(total)) // (2 * sum(total)) AS pooled_bp
    FROM snapshots GROUP BY ALL
)
SELECT cur.sector_id, cur.snapshot_month, cur.total_workers, cur.saudi_workers,
       cur.pooled_bp / 100 AS saudi_pct,
       (cur.pooled_bp - month_ago.pooled_bp) / 100 AS mom_change_pp,
       (cur.pooled_bp - year_ago.pooled_bp) / 100 AS yoy_change_pp,
       rank() OVER (PARTITION BY cur.month_no ORDER BY cur.pooled_bp DESC) AS sector_rank
FROM months cur
LEFT JOIN months month_ago
       ON month_ago.sector_id = cur.sector_id AND month_ago.month_no = cur.month_no - 1
LEFT JOIN months year_ago
       ON year_ago.sector_id = cur.sector_id AND year_ago.month_no = cur.month_no - 12
