SELECT sector_name, count(*) AS num_companies,
       (2 * sum(share_bp) + 10 * count(*)) // (20 * count(*)) / 10 AS avg_saudi_pct,
       min(shown_pct) AS min_saudi_pct, max(shown_pct) AS max_saudi_pct
FROM report_month
GROUP BY sector_name
