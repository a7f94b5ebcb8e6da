SELECT company_id, count(*) AS num_months,
       if(min(y) = max(y), 0, regr_slope(y, x)) AS slope_pp_per_month,
       regr_intercept(y, x) AS fitted_pct,
       if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM (SELECT company_id, exact_pct AS y, date_diff('month', DATE '2023-12-01', snapshot_month) AS x
      FROM snapshots)
GROUP BY company_id
HAVING count(*) >= 3
