WITH calendar AS (
    SELECT company_id,
           unnest(generate_series(min(snapshot_month), max(snapshot_month), INTERVAL 1 MONTH))::DATE
               AS snapshot_month
    FROM snapshots GROUP BY company_id
)
SELECT calendar.company_id, calendar.snapshot_month, known.snapshot_month AS source_month,
       date_diff('month', known.snapshot_month, calendar.snapshot_month) AS months_stale,
       total_headcount, saudi_headcount, band
FROM calendar
ASOF JOIN snapshots known
  ON known.company_id = calendar.company_id AND known.snapshot_month <= calendar.snapshot_month
WHERE months_stale > 0
