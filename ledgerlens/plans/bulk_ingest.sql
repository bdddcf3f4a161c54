-- Rows per ingested table (no row is dropped or added).
SELECT 'district' AS table_name, count(*) AS rows_written FROM district
UNION ALL
SELECT 'client' AS table_name, count(*) AS rows_written FROM client
UNION ALL
SELECT 'account' AS table_name, count(*) AS rows_written FROM account
UNION ALL
SELECT 'disp' AS table_name, count(*) AS rows_written FROM disp
UNION ALL
SELECT 'card' AS table_name, count(*) AS rows_written FROM card
UNION ALL
SELECT 'loan' AS table_name, count(*) AS rows_written FROM loan
UNION ALL
SELECT 'standing_order' AS table_name, count(*) AS rows_written FROM standing_order
UNION ALL
SELECT 'trans' AS table_name, count(*) AS rows_written FROM trans
