SELECT company_id, hire_gap,
       row_number() OVER largest_first AS gap_rank,
       (sum(hire_gap) OVER largest_first)::BIGINT AS cumulative_gap,
       100 * sum(hire_gap) OVER largest_first / sum(hire_gap) OVER () AS cumulative_pct
FROM (SELECT company_id, needed - saudi_headcount AS hire_gap FROM report_month WHERE band_rank > 3)
WINDOW largest_first AS (ORDER BY hire_gap DESC, company_id)
