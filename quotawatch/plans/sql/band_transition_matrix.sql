SELECT *, num_moves / sum(num_moves) OVER (PARTITION BY sector_id, from_band) AS probability
FROM (SELECT earlier.sector_id, earlier.band AS from_band, later.band AS to_band,
             count(*) AS num_moves
      FROM snapshots earlier
      JOIN snapshots later
        ON later.company_id = earlier.company_id AND later.month_no = earlier.month_no + 1
      GROUP BY ALL)
