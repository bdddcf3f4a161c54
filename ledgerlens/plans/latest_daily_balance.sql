-- End-of-day ledger rows: the largest trans_id per account and parsed day.
SELECT DISTINCT ON (account_id, trans_date)
       trans_id, account_id, trans_date, type, operation, amount, balance, k_symbol, bank, account
FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t
WHERE trans_date IS NOT NULL
ORDER BY account_id, trans_date, trans_id DESC
