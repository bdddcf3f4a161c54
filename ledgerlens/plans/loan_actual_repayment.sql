-- Posted loan payments per loan since its start, against the principal.
WITH t AS (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id),
l AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS start_date FROM loan),
m AS (
    SELECT l.loan_id, sum(t.amount) AS s, count(*) AS n
    FROM l JOIN t ON t.account_id = l.account_id AND t.k_symbol = 'LOAN_PAYMENT'
                 AND t.trans_date BETWEEN l.start_date AND DATE '2025-11-30'
    GROUP BY 1
), v AS (
    SELECT l.*, CASE WHEN l.start_date IS NULL THEN NULL ELSE coalesce(m.s, 0.0) END AS paid, m.n
    FROM l LEFT JOIN m USING (loan_id)
)
SELECT loan_id, paid AS paid_amount, CAST(coalesce(n, 0) AS BIGINT) AS n_payments,
       CASE WHEN amount IS NULL OR amount = 0 THEN NULL ELSE paid / amount END AS paid_share,
       CAST(CASE WHEN start_date IS NULL THEN NULL
                 ELSE greatest(least(floor(date_diff('day', start_date, DATE '2025-11-30') / 30), duration), 0) END AS BIGINT) AS expected_payments
FROM v
