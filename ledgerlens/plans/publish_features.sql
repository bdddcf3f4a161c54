-- Rows written per published snapshot table.
SELECT 'customer_features' AS table_name, DATE '2025-11-30' AS feature_date, count(*) AS rows_written FROM client
UNION ALL SELECT 'account_features', DATE '2025-11-30', count(*) FROM account
UNION ALL SELECT 'loan_features', DATE '2025-11-30', count(*) FROM loan
