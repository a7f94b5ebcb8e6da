WITH cut_offs AS (
    SELECT snapshot_month, unnest([5, 15, 30, 60, 90])::BIGINT AS days_after
    FROM valid_filings GROUP BY snapshot_month
),
known AS (
    SELECT * FROM cut_offs JOIN valid_filings USING (snapshot_month)
    WHERE filed_at < snapshot_month + INTERVAL 1 MONTH + to_days(days_after)
    QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month, days_after
                               ORDER BY filed_at DESC, filing_id DESC) = 1
)
SELECT snapshot_month, days_after, count(company_id) AS num_companies,
       coalesce(sum(total), 0)::BIGINT AS total_workers,
       coalesce(sum(saudi), 0)::BIGINT AS saudi_workers,
       (20000 * sum(saudi) + sum(total)) // (2 * sum(total)) / 100 AS monthly_saudi_pct
FROM cut_offs LEFT JOIN known USING (snapshot_month, days_after)
GROUP BY snapshot_month, days_after
