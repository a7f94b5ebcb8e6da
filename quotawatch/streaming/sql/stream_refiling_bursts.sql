WITH filings AS (
    SELECT *, filed_at > lag(filed_at) OVER (PARTITION BY company_id ORDER BY filed_at)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM headcounts WHERE company_id IS NOT NULL)
)
SELECT company_id, min(filed_at) AS first_filed_at, max(filed_at) AS last_filed_at,
       count(*) AS num_filings, min(saudi_headcount) AS min_saudi, max(saudi_headcount) AS max_saudi
FROM (SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY company_id ORDER BY filed_at) AS burst
      FROM filings)
GROUP BY company_id, burst
HAVING count(*) >= 2
