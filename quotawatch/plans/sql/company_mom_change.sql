SELECT cur.company_id, cur.company_name, cur.snapshot_month, cur.shown_pct AS saudi_pct,
       (cur.share_bp - prev.share_bp) / 100 AS mom_change_pp, cur.band
FROM snapshots cur
ASOF LEFT JOIN snapshots prev ON prev.company_id = cur.company_id AND prev.month_no < cur.month_no
