WITH trials AS (
    SELECT cur.*, prev.band AS prev_band, prev.band_rank AS prev_rank,
           (cur.saudi - prev.saudi)::BIGINT AS saudi_change,
           (cur.total - prev.total - saudi_change)::BIGINT AS expat_change,
           unnest(['saudi', 'expat']) AS changed,
           unnest([cur.saudi, prev.saudi]) AS trial_saudi,
           unnest([prev.total + saudi_change, prev.total + expat_change]) AS trial_total
    FROM snapshots cur
    JOIN snapshots prev ON prev.company_id = cur.company_id AND prev.month_no = cur.month_no - 1
    WHERE cur.band <> prev.band
),
outcomes AS (
    SELECT *, 10000 * trial_saudi // nullif(trial_total, 0) AS reached_bp,
           list_position([reached_bp >= 4000, reached_bp >= high_green_bp, reached_bp >= green_bp,
                          reached_bp >= yellow_bp, reached_bp >= 0], true) AS trial_rank,
           sign(trial_rank - prev_rank) = sign(band_rank - prev_rank) AS suffices
    FROM trials
)
SELECT company_id, snapshot_month, prev_band, band, saudi_change, expat_change,
       CASE count(*) FILTER (suffices)
           WHEN 0 THEN 'both' WHEN 2 THEN 'either' ELSE min(changed) FILTER (suffices) END AS cause
FROM outcomes
GROUP BY company_id, snapshot_month, prev_band, band, saudi_change, expat_change
