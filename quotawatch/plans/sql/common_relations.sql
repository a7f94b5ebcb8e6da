-- Relations that the other statements build on. Shares and floors ending in _bp are whole
-- ten-thousandths, and (2 * a + b) // (2 * b) is a / b rounded half up.
WITH RECURSIVE
placed_companies AS (
    SELECT *,
           round(yellow_threshold * 10000)::HUGEINT AS yellow_bp,
           round(green_threshold * 10000)::HUGEINT AS green_bp,
           round(high_green_threshold * 10000)::HUGEINT AS high_green_bp
    FROM companies JOIN sectors USING (sector_id)
),
valid_filings AS (
    SELECT *,
           total_headcount::HUGEINT AS total,
           saudi_headcount::HUGEINT AS saudi,
           100 * saudi / total AS exact_pct,
           (20000 * saudi + total) // (2 * total) AS share_bp,
           (share_bp + 5) // 10 / 10 AS shown_pct,
           ((total * green_bp + 9999) // 10000)::BIGINT AS needed,
           year(snapshot_month) * 12 + month(snapshot_month) AS month_no,
           list_position([10000 * saudi >= 4000 * total, 10000 * saudi >= high_green_bp * total,
                          10000 * saudi >= green_bp * total, 10000 * saudi >= yellow_bp * total,
                          true], true) AS band_rank,
           ['Platinum', 'High Green', 'Green', 'Yellow', 'Red'][band_rank] AS band
    FROM (SELECT DISTINCT * FROM headcounts) JOIN placed_companies USING (company_id)
    WHERE day(snapshot_month) = 1
      AND total_headcount > 0
      AND saudi_headcount BETWEEN 0 AND total_headcount
),
snapshots AS (
    SELECT * FROM valid_filings
    QUALIFY row_number() OVER (PARTITION BY company_id, snapshot_month
                               ORDER BY filed_at DESC, filing_id DESC) = 1
),
start_month AS (SELECT * FROM snapshots WHERE snapshot_month = DATE '2023-01-01'),
previous_month AS (SELECT * FROM snapshots WHERE snapshot_month = DATE '2023-11-01'),
report_month AS (SELECT * FROM snapshots WHERE snapshot_month = DATE '2023-12-01'),
spell_months AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY company_id ORDER BY month_no) AS spell
    FROM snapshots WHERE band_rank > 3
),
spells AS (
    SELECT run.*,
           earlier.company_id IS NOT NULL AS backslid,
           later.company_id IS NOT NULL AS recovered
    FROM (SELECT company_id, sector_id, min(month_no) AS first_no, max(month_no) AS last_no,
                 min(snapshot_month) AS start_month, max(snapshot_month) AS end_month,
                 count(*) AS num_months, count(*) FILTER (band = 'Red') AS red_months
          FROM spell_months GROUP BY company_id, sector_id, spell) run
    LEFT JOIN snapshots earlier
           ON earlier.company_id = run.company_id AND earlier.month_no = run.first_no - 1
    LEFT JOIN snapshots later
           ON later.company_id = run.company_id AND later.month_no = run.last_no + 1
),
upload_lines AS (
    SELECT line_id, file_name,
           [trim(field, ' ' || chr(9)) FOR field IN string_split(line_text, ',')] AS fields,
           try_cast(fields[1] AS BIGINT) AS company_id,
           date_trunc('month', try_cast(fields[2] AS DATE))::DATE AS snapshot_month,
           try_cast(fields[3] AS BIGINT) AS total_headcount,
           try_cast(fields[4] AS BIGINT) AS saudi_headcount,
           CASE WHEN line_text IS NULL OR fields = [''] THEN 'blank'
                WHEN fields[1] = 'company_id' THEN 'header'
                WHEN len(fields) < 4 THEN 'short'
                WHEN NOT (regexp_full_match(fields[1], '[0-9]{1,18}')
                          AND regexp_full_match(fields[3], '[0-9]{1,18}')
                          AND regexp_full_match(fields[4], '[0-9]{1,18}')) THEN 'bad_number'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR fields[2] LIKE '0000%' OR snapshot_month IS NULL THEN 'bad_date'
                WHEN total_headcount = 0 OR saudi_headcount > total_headcount THEN 'bad_counts'
                ELSE 'ok' END AS status
    FROM headcount_uploads
),
owner_walks AS (
    SELECT company_id, [company_id] AS path, false AS looped FROM companies
    UNION ALL
    SELECT walk.company_id, list_append(path, owner_id), list_contains(path, owner_id)
    FROM owner_walks walk JOIN company_owners link ON link.company_id = path[-1]
    WHERE NOT looped AND owner_id <> link.company_id
),
owner_groups AS (
    SELECT company_id,
           if(looped, list_min(path[list_position(path, path[-1]):]), path[-1]) AS group_id,
           if(looped, NULL, len(path) - 1) AS depth,
           looped AS reaches_ring
    FROM owner_walks
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY len(path) DESC) = 1
)
