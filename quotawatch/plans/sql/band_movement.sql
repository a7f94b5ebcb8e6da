SELECT company_id, later.company_name, later.city, later.sector_name,
       earlier.band AS start_band, later.band AS end_band,
       earlier.shown_pct AS start_saudi_pct, later.shown_pct AS end_saudi_pct,
       ['Improved', 'Unchanged', 'Declined'][sign(later.band_rank - earlier.band_rank) + 2]
           AS band_movement
FROM start_month earlier JOIN report_month later USING (company_id)
