SELECT sector_name, sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
       sum(total - saudi)::BIGINT AS expat_workers,
       (2000 * sum(saudi) + sum(total)) // (2 * sum(total)) / 10 AS sector_saudi_pct
FROM report_month
GROUP BY sector_name
