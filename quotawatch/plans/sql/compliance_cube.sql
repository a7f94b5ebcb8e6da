SELECT snapshot_month, grouping(city, sector_id, size_cat) AS subtotal_level,
       city, sector_id, size_cat,
       count(*) AS num_companies, count(*) FILTER (band_rank <= 3) AS num_compliant,
       sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
       100 * sum(saudi) / sum(total) AS saudi_pct
FROM snapshots
GROUP BY snapshot_month, CUBE (city, sector_id, size_cat)
