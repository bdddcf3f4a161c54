-- Trailing 30-day activity per account and day from its first posting to 2025-12-31.
WITH daily AS (
    SELECT account_id, trans_date, count(*) AS n, coalesce(sum(amount), 0.0) AS s, arg_max(balance, trans_id) AS b
    FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date IS NOT NULL AND trans_date <= DATE '2025-12-31' GROUP BY 1, 2
), grid AS (
    SELECT account_id, CAST(d AS DATE) AS day
    FROM (SELECT account_id, min(trans_date) AS f FROM daily GROUP BY 1) a,
         generate_series(CAST(a.f AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
), dense AS (
    SELECT g.account_id, g.day, coalesce(d.n, 0) AS n, coalesce(d.s, 0.0) AS s, d.b
    FROM grid g LEFT JOIN daily d ON d.account_id = g.account_id AND d.trans_date = g.day
), r AS (
    SELECT account_id, day,
           sum(n) OVER w AS txn_count, sum(s) OVER w AS amount_sum, avg(b) OVER w AS avg_closing_balance
    FROM dense
    WINDOW w AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)
)
SELECT account_id, day, CAST(txn_count AS BIGINT) AS txn_count, amount_sum, avg_closing_balance
FROM r WHERE day >= DATE '2023-01-01'
