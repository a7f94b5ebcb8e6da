SELECT '1a' AS report_id, 'headcount_snapshot' AS report_name, count(*) AS row_count
    FROM report_month
UNION ALL SELECT '1b', 'workforce_by_city', count(DISTINCT [city]) FROM report_month
UNION ALL SELECT '1c', 'largest_employers', least(count(*), 5) FROM report_month
UNION ALL SELECT '2a', 'company_bands', count(*) FROM report_month
UNION ALL SELECT '2b', 'band_distribution', count(DISTINCT band) FROM report_month
UNION ALL SELECT '2c', 'sector_benchmark', count(DISTINCT sector_name) FROM report_month
UNION ALL SELECT '3a', 'hire_gap', count(*) FROM report_month WHERE band_rank > 3
UNION ALL SELECT '3b', 'downgrade_risk', count(*)
    FROM report_month cur JOIN previous_month prev USING (company_id)
    WHERE cur.share_bp < prev.share_bp
UNION ALL SELECT '3c', 'compliance_summary', count(DISTINCT band_rank > 3) FROM report_month
UNION ALL SELECT '4a', 'workforce_by_sector', count(DISTINCT sector_name) FROM report_month
UNION ALL SELECT '4b', 'sector_noncompliance', count(DISTINCT sector_name)
    FROM snapshots WHERE band_rank > 3
UNION ALL SELECT '4c', 'sector_compliance_rate', count(DISTINCT sector_name) FROM snapshots
UNION ALL SELECT '5a', 'monthly_trend', count(DISTINCT snapshot_month) FROM snapshots
UNION ALL SELECT '5b', 'company_mom_change', count(*) FROM snapshots
UNION ALL SELECT '5c', 'band_movement', count(*)
    FROM start_month JOIN report_month USING (company_id)
UNION ALL SELECT '5d', 'best_worst_month', count(DISTINCT company_id) FROM snapshots
