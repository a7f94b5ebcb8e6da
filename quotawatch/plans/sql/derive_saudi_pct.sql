SELECT company_id, snapshot_month, total_headcount, saudi_headcount,
       (20000::HUGEINT * saudi_headcount + total_headcount) // (2::HUGEINT * total_headcount)
           / 10000 AS saudi_pct
FROM headcounts
WHERE company_id IS NOT NULL AND day(snapshot_month) = 1
  AND total_headcount > 0 AND saudi_headcount BETWEEN 0 AND total_headcount
QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                           ORDER BY filed_at DESC, filing_id DESC) = 1
