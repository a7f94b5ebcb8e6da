SELECT 'sectors' AS table_name, count(*) AS row_count FROM sectors
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'monthly_snapshots', count(*) FROM snapshots
