SELECT 'sectors' AS table_name, count(*) AS rows_read, count(*) AS row_count FROM sectors
UNION ALL SELECT 'companies', count(*), count(*) FROM companies
UNION ALL SELECT 'monthly_snapshots', (SELECT count(*) FROM headcounts), count(*) FROM snapshots
