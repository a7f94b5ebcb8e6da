SELECT sector_id, num_companies,
       if(defined, correlation, NULL) AS correlation, if(defined, slope, NULL) AS pp_per_doubling
FROM (SELECT sector_id, count(*) AS num_companies,
             count(*) >= 3 AND min(total) < max(total) AND min(exact_pct) < max(exact_pct)
                 AS defined,
             corr(exact_pct, log2(total)) AS correlation,
             regr_slope(exact_pct, log2(total)) AS slope
      FROM report_month GROUP BY sector_id)
