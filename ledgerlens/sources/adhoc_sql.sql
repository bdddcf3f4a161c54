-- Monthly ledger volume per transaction type, 2023-01-01 to 2025-12-31.
SELECT strftime(d, '%Y-%m') AS month, type, count(*) AS n_rows, sum(amount) AS amount
FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS d FROM trans) t
WHERE d BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
