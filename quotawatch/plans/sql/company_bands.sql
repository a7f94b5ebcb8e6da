SELECT company_id, company_name, city, sector_name, shown_pct AS saudi_pct, band
FROM report_month
