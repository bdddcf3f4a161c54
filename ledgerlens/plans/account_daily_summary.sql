-- Per account and parsed day: postings, directional sums and closing balance.
SELECT account_id, trans_date, count(*) AS n_rows,
       coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) AS credit_amount,
       coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS debit_amount,
       coalesce(sum(CASE WHEN type NOT IN ('CREDIT', 'DEBIT') THEN amount END), 0.0) AS other_amount,
       coalesce(sum(CASE WHEN k_symbol = 'SALARY' THEN amount END), 0.0) AS salary_amount,
       arg_max(balance, trans_id) AS closing_balance
FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t
WHERE trans_date IS NOT NULL
GROUP BY account_id, trans_date
