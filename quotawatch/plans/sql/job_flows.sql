SELECT sector_id, snapshot_month, count(*) AS num_companies,
       sum(greatest(saudi_change, 0))::BIGINT AS saudi_posts_added,
       sum(greatest(-saudi_change, 0))::BIGINT AS saudi_posts_cut,
       sum(greatest(expat_change, 0))::BIGINT AS expat_posts_added,
       sum(greatest(-expat_change, 0))::BIGINT AS expat_posts_cut,
       sum(if(saudi_change > 0 AND expat_change < 0, least(saudi_change, -expat_change), 0))::BIGINT
           AS posts_localised
FROM (SELECT cur.sector_id, cur.snapshot_month, cur.saudi - prev.saudi AS saudi_change,
             cur.total - prev.total - saudi_change AS expat_change
      FROM snapshots cur
      JOIN snapshots prev ON prev.company_id = cur.company_id AND prev.month_no = cur.month_no - 1)
GROUP BY sector_id, snapshot_month
