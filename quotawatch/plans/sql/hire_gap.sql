SELECT company_id, company_name, city, sector_name, total_headcount, saudi_headcount,
       shown_pct AS current_saudi_pct, (green_bp + 5) // 10 / 10 AS green_threshold_pct, band,
       needed AS saudi_needed_for_green, greatest(needed - saudi_headcount, 0) AS hire_gap
FROM report_month
WHERE band_rank > 3
