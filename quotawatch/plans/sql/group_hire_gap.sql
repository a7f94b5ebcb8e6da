SELECT group_id, count(*) AS num_companies,
       sum(total)::BIGINT AS total_workers, sum(saudi)::BIGINT AS saudi_workers,
       sum(greatest(need - saudi, 0))::BIGINT AS separate_gap,
       greatest(sum(need) - sum(saudi), 0)::BIGINT AS pooled_gap
FROM (SELECT *, (total * least(green_bp, 4000) + 9999) // 10000 AS need FROM report_month)
JOIN owner_groups USING (company_id)
GROUP BY group_id
HAVING count(*) >= 2
