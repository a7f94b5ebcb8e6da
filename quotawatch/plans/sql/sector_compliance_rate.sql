SELECT sector_name, count(*) AS total_observations,
       count(*) FILTER (band_rank <= 3) AS compliant_months,
       (2000 * compliant_months + count(*)) // (2 * count(*)) / 10 AS compliance_rate_pct
FROM snapshots
GROUP BY sector_name
