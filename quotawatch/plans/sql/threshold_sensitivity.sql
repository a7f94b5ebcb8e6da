SELECT sector_id, shift_pp, count(*) AS num_companies, count(*) FILTER (falls_short) AS num_short,
       sum(if(falls_short, (total * floor_bp + 9999) // 10000 - saudi, 0))::BIGINT AS total_hire_gap
FROM (SELECT *, greatest(0, least(10000, green_bp + 100 * shift_pp)) AS floor_bp,
             10000 * saudi < least(floor_bp, 4000) * total AS falls_short
      FROM (SELECT *, unnest(range(-5, 6)) AS shift_pp FROM report_month))
GROUP BY sector_id, shift_pp
