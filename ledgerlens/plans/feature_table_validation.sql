-- Rule violations of the 2025-11-30 account and loan snapshots.
WITH af AS (WITH d AS (SELECT DATE '2025-11-30' AS feature_date),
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
lf AS (WITH d AS (SELECT DATE '2025-11-30' AS feature_date),
g AS (
    SELECT l.*, d.feature_date, CAST(date_diff('day', CASE WHEN l.date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(l.date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END, d.feature_date) AS BIGINT) AS age
    FROM loan l CROSS JOIN d
)
SELECT loan_id, feature_date, age AS loan_age_days,
       CAST(amount AS DOUBLE) AS loan_amount, CAST(duration AS DOUBLE) AS loan_duration_months,
       payments AS loan_monthly_payment_amount,
       CASE WHEN age IS NULL OR duration IS NULL THEN NULL
            WHEN duration = 0 THEN 0.0
            ELSE least(age / 30.0, CAST(duration AS DOUBLE)) / duration END AS loan_paid_installment_ratio
FROM g
)
SELECT 'account_features' AS table_name, 'key_repeated' AS rule,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM af GROUP BY account_id) g WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL SELECT 'account_features', 'missing_column', 0
UNION ALL SELECT 'account_features', 'negative_count', (SELECT count(*) FROM af WHERE account_txn_count_30d < 0)
UNION ALL SELECT 'account_features', 'ratio_above_one', 0
UNION ALL SELECT 'account_features', 'null_feature', (SELECT count(*) FROM af WHERE account_txn_count_30d IS NULL OR account_txn_amount_sum_30d IS NULL OR account_avg_balance_30d IS NULL OR account_standing_order_amount_sum IS NULL)
UNION ALL SELECT 'loan_features', 'key_repeated', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM lf GROUP BY loan_id) g WHERE n > 1), 0) AS BIGINT)
UNION ALL SELECT 'loan_features', 'missing_column', 0
UNION ALL SELECT 'loan_features', 'negative_count', 0
UNION ALL SELECT 'loan_features', 'ratio_above_one', (SELECT count(*) FROM lf WHERE loan_paid_installment_ratio > 1)
UNION ALL SELECT 'loan_features', 'null_feature', 0
