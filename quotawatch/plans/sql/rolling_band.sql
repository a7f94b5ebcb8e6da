SELECT cur.company_id, cur.snapshot_month, cur.band, count(*) AS months_in_window,
       100 * sum(past.saudi) / sum(past.total) AS rolling_saudi_pct,
       CASE WHEN 10000 * sum(past.saudi) >= 4000 * sum(past.total) THEN 'Platinum'
            WHEN 10000 * sum(past.saudi) >= cur.high_green_bp * sum(past.total) THEN 'High Green'
            WHEN 10000 * sum(past.saudi) >= cur.green_bp * sum(past.total) THEN 'Green'
            WHEN 10000 * sum(past.saudi) >= cur.yellow_bp * sum(past.total) THEN 'Yellow'
            ELSE 'Red' END AS rolling_band
FROM snapshots cur
JOIN snapshots past
  ON past.company_id = cur.company_id AND cur.month_no - past.month_no BETWEEN 0 AND 5
GROUP BY cur.company_id, cur.snapshot_month, cur.band,
         cur.high_green_bp, cur.green_bp, cur.yellow_bp
