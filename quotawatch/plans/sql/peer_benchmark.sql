SELECT company_id, sector_id, share_bp / 100 AS saudi_pct,
       count(*) OVER peers AS num_peers,
       avg(share_bp) OVER peers / 100 AS peer_avg_pct,
       median(share_bp::DOUBLE) OVER peers / 100 AS peer_median_pct,
       rank() OVER (peers ORDER BY share_bp DESC) AS peer_rank,
       100 * (rank() OVER (peers ORDER BY share_bp) - 1) / count(*) OVER peers AS peers_below_pct
FROM report_month
WINDOW peers AS (PARTITION BY sector_id)
