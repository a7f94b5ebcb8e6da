SELECT filing_id, company_id, snapshot_month,
       (20000 * saudi + total) // (2 * total) / 10000 AS saudi_pct,
       ['Platinum', 'High Green', 'Green', 'Yellow', 'Red'][band_rank] AS band,
       band_rank::BIGINT AS band_rank,
       if(band_rank <= 3, 'Compliant', 'Non-Compliant') AS compliance_status
FROM (SELECT *,
             saudi_headcount::HUGEINT AS saudi,
             if(total_headcount > 0 AND saudi BETWEEN 0 AND total_headcount,
                total_headcount::HUGEINT, NULL) AS total,
             list_position([10000 * saudi >= 4000 * total AND green_bp IS NOT NULL,
                            10000 * saudi >= high_green_bp * total,
                            10000 * saudi >= green_bp * total,
                            10000 * saudi >= yellow_bp * total,
                            10000 * saudi < yellow_bp * total], true) AS band_rank
      FROM (SELECT DISTINCT * FROM headcounts) LEFT JOIN placed_companies USING (company_id))
