SELECT company_id, band, company_name, city, sector_name, total_headcount, saudi_headcount
FROM report_month
