SELECT company_id, company_name, size_cat, sector_name, total_headcount
FROM report_month
ORDER BY total_headcount DESC, company_id
LIMIT 5
