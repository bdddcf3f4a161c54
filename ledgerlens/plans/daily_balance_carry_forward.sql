-- Dense daily balance per account from its first posting to 2025-12-31.
WITH eod AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS bal
    FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date IS NOT NULL AND trans_date <= DATE '2025-12-31' GROUP BY 1, 2
), grid AS (
    SELECT account_id, CAST(d AS DATE) AS day
    FROM (SELECT account_id, min(trans_date) AS f FROM eod GROUP BY 1) a,
         generate_series(CAST(a.f AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
)
SELECT g.account_id, g.day, e.bal AS balance, e.trans_date = g.day AS posted
FROM grid g ASOF LEFT JOIN eod e ON g.account_id = e.account_id AND g.day >= e.trans_date
