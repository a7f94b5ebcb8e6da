SELECT sector_name, count(*) AS non_compliant_appearances,
       count(DISTINCT company_id) AS distinct_companies
FROM snapshots
WHERE band_rank > 3
GROUP BY sector_name
