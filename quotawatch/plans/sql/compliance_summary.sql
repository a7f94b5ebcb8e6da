SELECT compliance_status, num_companies,
       (2000 * num_companies + everyone) // (2 * everyone) / 10 AS pct
FROM (SELECT if(band_rank <= 3, 'Compliant', 'Non-Compliant') AS compliance_status,
             count(*) AS num_companies, (SELECT count(*) FROM report_month) AS everyone
      FROM report_month GROUP BY 1)
