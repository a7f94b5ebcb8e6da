SELECT company_id, company_name,
       first(snapshot_month ORDER BY share_bp DESC, month_no) AS best_month,
       max(shown_pct) AS best_pct,
       first(snapshot_month ORDER BY share_bp, month_no) AS worst_month,
       min(shown_pct) AS worst_pct
FROM snapshots
GROUP BY company_id, company_name
