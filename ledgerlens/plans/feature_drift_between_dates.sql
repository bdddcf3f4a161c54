-- Mean shift and share of accounts whose value changed between 2025-10-31 and 2025-11-30.
WITH h AS (WITH d AS (SELECT DATE '2025-10-31' AS feature_date UNION ALL SELECT DATE '2025-11-30'),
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
),
b AS (SELECT * FROM (SELECT account_id, CAST(account_tenure_days AS DOUBLE) AS account_tenure_days, CAST(account_txn_count_30d AS DOUBLE) AS account_txn_count_30d, CAST(account_txn_amount_sum_30d AS DOUBLE) AS account_txn_amount_sum_30d, CAST(account_avg_balance_30d AS DOUBLE) AS account_avg_balance_30d, CAST(account_standing_order_amount_sum AS DOUBLE) AS account_standing_order_amount_sum FROM h WHERE feature_date = DATE '2025-10-31') UNPIVOT INCLUDE NULLS (v FOR feature IN (account_tenure_days, account_txn_count_30d, account_txn_amount_sum_30d, account_avg_balance_30d, account_standing_order_amount_sum))),
a AS (SELECT * FROM (SELECT account_id, CAST(account_tenure_days AS DOUBLE) AS account_tenure_days, CAST(account_txn_count_30d AS DOUBLE) AS account_txn_count_30d, CAST(account_txn_amount_sum_30d AS DOUBLE) AS account_txn_amount_sum_30d, CAST(account_avg_balance_30d AS DOUBLE) AS account_avg_balance_30d, CAST(account_standing_order_amount_sum AS DOUBLE) AS account_standing_order_amount_sum FROM h WHERE feature_date = DATE '2025-11-30') UNPIVOT INCLUDE NULLS (v FOR feature IN (account_tenure_days, account_txn_count_30d, account_txn_amount_sum_30d, account_avg_balance_30d, account_standing_order_amount_sum)))
SELECT coalesce(b.feature, a.feature) AS feature, avg(b.v) AS mean_before, avg(a.v) AS mean_after,
       count(*) FILTER (WHERE b.v IS DISTINCT FROM a.v) / count(*) AS changed_share
FROM b FULL JOIN a ON a.account_id = b.account_id AND a.feature = b.feature
GROUP BY 1
