SELECT band, num_companies,
       (2000 * num_companies + everyone) // (2 * everyone) / 10 AS pct_of_total
FROM (SELECT band, count(*) AS num_companies, (SELECT count(*) FROM report_month) AS everyone
      FROM report_month GROUP BY band)
