-- Rows per value-month partition of the typed ledger.
SELECT strftime(CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END, '%Y-%m') AS month, count(*) AS rows FROM trans GROUP BY 1
