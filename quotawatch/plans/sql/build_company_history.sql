WITH states AS (
    SELECT company_id, NULL::TIMESTAMP AS changed_at,
           struct_pack(company_name, city, sector_id, size_cat) AS state
    FROM companies
    UNION ALL
    SELECT company_id, changed_at,
           if(change_type = 'upsert', struct_pack(company_name, city, sector_id, size_cat), NULL)
    FROM company_updates
    WHERE company_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY company_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)
)
SELECT company_id, count(state) OVER timeline AS version_no,
       state.company_name, state.city, state.sector_id, state.size_cat,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY company_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
