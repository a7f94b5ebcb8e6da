SELECT cur.company_id, cur.snapshot_month, prev.band AS prev_band, cur.band,
       (cur.band_rank - prev.band_rank)::BIGINT AS bands_lost,
       prev.band_rank <= 3 AND cur.band_rank > 3 AS lost_compliance
FROM snapshots cur
JOIN snapshots prev ON prev.company_id = cur.company_id AND prev.month_no = cur.month_no - 1
WHERE cur.band_rank > prev.band_rank
