SELECT sector_id,
       coalesce(sum((earlier.w + later.w) / 2 * (later.r - earlier.r)), 0) AS within_pp,
       coalesce(sum((earlier.r + later.r) / 2 * (later.w - earlier.w)), 0) AS mix_pp,
       coalesce(sum(later.w * later.r) FILTER (earlier.w IS NULL), 0) AS entry_pp,
       0 - coalesce(sum(earlier.w * earlier.r) FILTER (later.w IS NULL), 0) AS exit_pp
FROM (SELECT *, exact_pct AS r, total / sum(total) OVER () AS w FROM start_month) earlier
FULL JOIN (SELECT *, exact_pct AS r, total / sum(total) OVER () AS w FROM report_month) later
    USING (company_id, sector_id)
GROUP BY 1
