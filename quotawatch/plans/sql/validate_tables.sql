WITH per_rule AS (
    UNPIVOT (SELECT 'sectors' AS table_name,
                    count(*) - count(COLUMNS(*)) AS "not_null:\0",
                    count(sector_id) - count(DISTINCT sector_id) AS "unique:sector_id"
             FROM sectors)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'companies' AS table_name,
                    count(*) - count(COLUMNS(*)) AS "not_null:\0",
                    count(company_id) - count(DISTINCT company_id) AS "unique:company_id",
                    count(*) FILTER (size_cat NOT IN ('Small', 'Medium', 'Large'))
                        AS "domain:size_cat",
                    count(sector_id) FILTER (sector_id NOT IN (SELECT sector_id FROM sectors))
                        AS "foreign_key:sector_id"
             FROM companies)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'headcounts' AS table_name,
                    count(*) - count(COLUMNS('company_id|snapshot_month|.*_headcount'))
                        AS "not_null:\0",
                    count(filing_id) - count(DISTINCT filing_id) AS "unique:filing_id",
                    count(company_id) FILTER (company_id NOT IN (SELECT company_id FROM companies))
                        AS "foreign_key:company_id",
                    count(*) FILTER (day(snapshot_month) <> 1) AS first_of_month,
                    count(*) FILTER (total_headcount <= 0) AS total_positive,
                    count(total_headcount)
                        FILTER (saudi_headcount < 0 OR saudi_headcount > total_headcount)
                        AS saudi_range,
                    count(company_id || '/' || snapshot_month)
                        - count(DISTINCT company_id || '/' || snapshot_month) AS unique_grain
             FROM headcounts)
    ON COLUMNS(* EXCLUDE table_name)
)
SELECT table_name, name AS rule, value AS violations FROM per_rule
