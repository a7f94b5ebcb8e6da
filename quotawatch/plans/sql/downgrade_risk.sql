SELECT company_id, cur.company_name, cur.city,
       prev.shown_pct AS prev_saudi_pct, cur.shown_pct AS cur_saudi_pct,
       (cur.share_bp - prev.share_bp) / 100 AS mom_change_pp, cur.band AS cur_band,
       CASE WHEN cur.band_rank = 3 AND above_yellow < 0.02::DOUBLE THEN 'At risk: near Yellow'
            WHEN cur.band_rank = 4 AND above_yellow < 0.01::DOUBLE THEN 'At risk: near Red'
            ELSE 'Stable' END AS risk_flag
FROM (SELECT *, share_bp / 10000 - yellow_threshold AS above_yellow FROM report_month) cur
JOIN previous_month prev USING (company_id)
WHERE cur.share_bp < prev.share_bp
