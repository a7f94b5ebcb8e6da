SELECT company_id, year(snapshot_month) AS report_year, count(*) AS months_filed,
       count(*) FILTER (band = 'Platinum') AS platinum_months,
       count(*) FILTER (band = 'High Green') AS high_green_months,
       count(*) FILTER (band = 'Green') AS green_months,
       count(*) FILTER (band = 'Yellow') AS yellow_months,
       count(*) FILTER (band = 'Red') AS red_months,
       arg_min(band, month_no) AS first_band, arg_max(band, month_no) AS last_band,
       count(*) FILTER (band_rank < previous_rank) AS num_upgrades,
       count(*) FILTER (band_rank > previous_rank) AS num_downgrades,
       CASE WHEN max(band_rank) <= 3 THEN 'Always compliant'
            WHEN min(band_rank) > 3 THEN 'Never compliant' ELSE 'Mixed' END AS standing
FROM (SELECT *, lag(band_rank) OVER (PARTITION BY company_id, year(snapshot_month)
                                     ORDER BY month_no) AS previous_rank
      FROM snapshots)
GROUP BY company_id, report_year
