SELECT city, count(*) AS num_companies,
       sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
       (2000 * sum(saudi) + sum(total)) // (2 * sum(total)) / 10 AS overall_saudi_pct
FROM report_month
GROUP BY city
