-- The typed ledger, one row per trans_id.
SELECT trans_id, account_id, trans_date, type, operation, amount, balance, k_symbol, bank, account FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t
