SELECT company_id, cur.band, cur.share_bp / 100 AS saudi_pct, floor_bp / 100 AS floor_pct,
       (cur.share_bp - floor_bp) / 100 AS margin_pp,
       (cur.share_bp - prev.share_bp) / 100 AS mom_change_pp
FROM (SELECT *, [4000, high_green_bp, green_bp, yellow_bp][band_rank] AS floor_bp
      FROM report_month WHERE band <> 'Red') cur
JOIN previous_month prev USING (company_id)
WHERE cur.share_bp < prev.share_bp AND cur.share_bp - floor_bp < 200
