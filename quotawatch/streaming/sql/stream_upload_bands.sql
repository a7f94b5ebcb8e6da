SELECT company_id, snapshot_month, line_id, total_headcount, saudi_headcount,
       CASE WHEN reached_bp >= 4000 THEN 'Platinum'
            WHEN reached_bp >= high_green_bp THEN 'High Green'
            WHEN reached_bp >= green_bp THEN 'Green'
            WHEN reached_bp >= yellow_bp THEN 'Yellow'
            ELSE 'Red' END AS band
FROM (SELECT *, 10000::HUGEINT * saudi_headcount // total_headcount AS reached_bp
      FROM upload_lines WHERE status = 'ok')
JOIN placed_companies USING (company_id)
QUALIFY line_id = max(line_id) OVER (PARTITION BY company_id, snapshot_month)
