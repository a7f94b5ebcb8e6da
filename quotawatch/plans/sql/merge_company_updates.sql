WITH decisions AS (
    SELECT * FROM company_updates
    WHERE company_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, 'unchanged' AS merge_action FROM companies ANTI JOIN decisions USING (company_id)
UNION ALL
SELECT d.company_id, d.company_name, d.city, d.sector_id, d.size_cat,
       CASE WHEN c.company_id IS NULL THEN 'inserted'
            WHEN (c.company_name, c.city, c.sector_id, c.size_cat)
                 IS DISTINCT FROM (d.company_name, d.city, d.sector_id, d.size_cat) THEN 'updated'
            ELSE 'unchanged' END
FROM decisions d LEFT JOIN companies c ON c.company_id = d.company_id
WHERE change_type = 'upsert'
