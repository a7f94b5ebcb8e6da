SELECT company_id, company_name, city, sector_name, total_headcount, saudi_headcount,
       total_headcount - saudi_headcount AS expat_headcount, shown_pct AS saudi_pct
FROM report_month
