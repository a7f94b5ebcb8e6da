SELECT company_id, sector_id, hire_gap,
       (sum(hire_gap) OVER (PARTITION BY sector_id ORDER BY hire_gap, company_id))::BIGINT
           AS hires_spent,
       (sum(hire_gap) OVER (PARTITION BY sector_id) // 4)::BIGINT AS sector_budget
FROM (SELECT *, needed - saudi_headcount AS hire_gap FROM report_month WHERE band_rank > 3)
QUALIFY hires_spent <= sector_budget
