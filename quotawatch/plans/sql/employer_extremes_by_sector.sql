SELECT sector_id, 'largest' AS list_name,
       row_number() OVER (PARTITION BY sector_id ORDER BY total DESC, company_id) AS place,
       company_id, total_headcount, band
FROM report_month QUALIFY place <= 5
UNION ALL
SELECT sector_id, 'smallest',
       row_number() OVER (PARTITION BY sector_id ORDER BY total, company_id) AS place,
       company_id, total_headcount, band
FROM report_month QUALIFY place <= 5
