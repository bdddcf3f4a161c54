-- Account snapshots at every month end from 2023-01-31 to 2025-11-30.
WITH d AS (SELECT CAST(CAST(x AS DATE) - 1 AS DATE) AS feature_date FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(x)),
t AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans),
w AS (SELECT d.feature_date, t.* FROM d JOIN t ON t.trans_date BETWEEN d.feature_date - 30 AND d.feature_date),
eod AS (SELECT feature_date, account_id, trans_date, arg_max(balance, trans_id) AS closing FROM w GROUP BY 1, 2, 3),
tx AS (SELECT feature_date, account_id, count(*) AS n, sum(amount) AS s FROM w GROUP BY 1, 2),
bal AS (SELECT feature_date, account_id, avg(closing) AS b FROM eod GROUP BY 1, 2),
so AS (SELECT account_id, sum(amount) AS s FROM standing_order GROUP BY 1),
a AS (SELECT account_id, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS opened_date FROM account)
SELECT a.account_id, d.feature_date,
       CAST(date_diff('day', a.opened_date, d.feature_date) AS BIGINT) AS account_tenure_days,
       CAST(coalesce(tx.n, 0) AS BIGINT) AS account_txn_count_30d,
       coalesce(tx.s, 0.0) AS account_txn_amount_sum_30d,
       coalesce(bal.b, 0.0) AS account_avg_balance_30d,
       coalesce(so.s, 0.0) AS account_standing_order_amount_sum
FROM a CROSS JOIN d
LEFT JOIN tx USING (account_id, feature_date) LEFT JOIN bal USING (account_id, feature_date) LEFT JOIN so USING (account_id)
