SELECT *, product(1 - recoveries / spells_at_risk)
              OVER (PARTITION BY sector_id ORDER BY num_months) AS still_noncompliant
FROM (SELECT sector_id, steps.num_months,
             count(*) FILTER (spells.num_months >= steps.num_months) AS spells_at_risk,
             count(*) FILTER (spells.num_months = steps.num_months AND recovered) AS recoveries
      FROM (SELECT sector_id, unnest(generate_series(1, max(num_months))) AS num_months
            FROM spells GROUP BY sector_id) steps
      JOIN spells USING (sector_id)
      GROUP BY sector_id, steps.num_months)
