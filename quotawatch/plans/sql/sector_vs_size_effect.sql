WITH factors AS (SELECT unnest(['sector_id', 'size_cat', 'city']) AS factor),
observations AS (
    SELECT unnest(['sector_id', 'size_cat', 'city']) AS factor,
           unnest([sector_id::VARCHAR, size_cat, city]) AS level, saudi / total AS x
    FROM report_month
),
with_means AS (
    SELECT *, avg(x) OVER (PARTITION BY factor, level) AS group_mean,
           avg(x) OVER (PARTITION BY factor) AS overall_mean
    FROM observations
)
SELECT factor, count(x) AS num_companies,
       count(DISTINCT [level]) FILTER (x IS NOT NULL) AS num_groups,
       if(min(x) < max(x),
          sum((group_mean - overall_mean) ** 2) / sum((x - overall_mean) ** 2), NULL)
           AS variance_explained
FROM factors LEFT JOIN with_means USING (factor)
GROUP BY factor
