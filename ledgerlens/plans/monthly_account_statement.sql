-- Monthly statement per account over one row per trans_id.
SELECT account_id, strftime(trans_date, '%Y-%m') AS month, count(*) AS n_rows,
       coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) AS credits,
       coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS debits,
       coalesce(sum(CASE WHEN type NOT IN ('CREDIT', 'DEBIT') THEN amount END), 0.0) AS other_out,
       arg_min_null(balance - CASE WHEN type = 'CREDIT' THEN amount ELSE -amount END, (trans_date, trans_id)) AS opening_balance,
       arg_max_null(balance, (trans_date, trans_id)) AS closing_balance
FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t
WHERE trans_date IS NOT NULL
GROUP BY 1, 2
