SELECT company_id, min(company_id) OVER namesakes AS first_company_id,
       count(*) OVER namesakes AS group_size
FROM (SELECT company_id,
             trim(regexp_replace(lower(nfc_normalize(COLUMNS('company_name|city'))),
                                 '[ \t\r\n]+', ' ', 'g'), ' ')
      FROM companies)
WHERE company_name <> '' AND city <> ''
WINDOW namesakes AS (PARTITION BY company_name, city)
QUALIFY group_size >= 2
