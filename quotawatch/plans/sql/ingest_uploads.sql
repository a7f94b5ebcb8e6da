SELECT line_id, file_name, status, company_id, snapshot_month, total_headcount, saudi_headcount
FROM upload_lines WHERE status = 'ok'
UNION ALL
SELECT line_id, file_name, status, NULL, NULL, NULL, NULL
FROM upload_lines WHERE status <> 'ok'
