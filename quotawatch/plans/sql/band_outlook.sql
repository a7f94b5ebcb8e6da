WITH RECURSIVE chances AS (
    SELECT earlier.sector_id, earlier.band, later.band AS to_band,
           count(*) / sum(count(*)) OVER (PARTITION BY earlier.sector_id, earlier.band) AS chance
    FROM snapshots earlier
    JOIN snapshots later
      ON later.company_id = earlier.company_id AND later.month_no = earlier.month_no + 1
    WHERE later.snapshot_month <= DATE '2023-12-01'
    GROUP BY earlier.sector_id, earlier.band, later.band
),
outlook AS (
    SELECT sector_id, 0::BIGINT AS months_ahead, band, count(*)::DOUBLE AS expected
    FROM report_month GROUP BY sector_id, band
    UNION ALL
    SELECT sector_id, months_ahead + 1, coalesce(to_band, band), sum(expected * coalesce(chance, 1))
    FROM outlook LEFT JOIN chances USING (sector_id, band)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
),
grid AS (
    SELECT *, unnest(['Platinum', 'High Green', 'Green', 'Yellow', 'Red']) AS band
    FROM (SELECT sector_id, unnest(range(1, 13)) AS months_ahead
          FROM report_month GROUP BY sector_id)
)
SELECT sector_id, months_ahead, band, coalesce(expected, 0) AS expected_companies
FROM grid LEFT JOIN outlook USING (sector_id, months_ahead, band)
