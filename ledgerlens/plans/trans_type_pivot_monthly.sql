-- Amounts by transaction type per account and month.
SELECT account_id, strftime(trans_date, '%Y-%m') AS month,
       coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) AS credit,
       coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS debit,
       coalesce(sum(CASE WHEN type = 'WITHDRAWAL' THEN amount END), 0.0) AS withdrawal,
       coalesce(sum(CASE WHEN type NOT IN ('CREDIT', 'DEBIT', 'WITHDRAWAL') THEN amount END), 0.0) AS other
FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t WHERE trans_date IS NOT NULL GROUP BY 1, 2
