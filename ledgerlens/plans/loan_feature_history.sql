-- Loan snapshots at every month end from 2023-01-31 to 2025-11-30.
WITH d AS (SELECT CAST(CAST(x AS DATE) - 1 AS DATE) AS feature_date FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(x)),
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
