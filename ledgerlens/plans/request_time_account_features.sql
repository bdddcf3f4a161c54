-- Account features as of the day before each request's own day.
WITH t AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans),
eod AS (SELECT account_id, trans_date, arg_max(balance, trans_id) AS bal FROM t WHERE trans_date IS NOT NULL GROUP BY 1, 2),
r AS (
    SELECT request_id, account_id, CAST(event_timestamp AS DATE) - 1 AS as_of
    FROM feature_request WHERE event_timestamp IS NOT NULL
), p AS (SELECT DISTINCT account_id, as_of FROM r),
tx AS (
    SELECT p.account_id, p.as_of, count(*) AS n, sum(t.amount) AS s
    FROM p JOIN t ON t.account_id = p.account_id AND t.trans_date BETWEEN p.as_of - 30 AND p.as_of GROUP BY 1, 2
), bal AS (
    SELECT p.account_id, p.as_of, avg(e.bal) AS b
    FROM p JOIN eod e ON e.account_id = p.account_id AND e.trans_date BETWEEN p.as_of - 30 AND p.as_of GROUP BY 1, 2
), so AS (SELECT account_id, sum(amount) AS s FROM standing_order GROUP BY 1),
a AS (SELECT account_id, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS opened_date FROM account)
SELECT r.request_id, r.account_id, r.as_of,
       CAST(date_diff('day', a.opened_date, r.as_of) AS BIGINT) AS account_tenure_days,
       CASE WHEN a.account_id IS NOT NULL THEN CAST(coalesce(tx.n, 0) AS BIGINT) END AS account_txn_count_30d,
       CASE WHEN a.account_id IS NOT NULL THEN coalesce(tx.s, 0.0) END AS account_txn_amount_sum_30d,
       CASE WHEN a.account_id IS NOT NULL THEN coalesce(bal.b, 0.0) END AS account_avg_balance_30d,
       CASE WHEN a.account_id IS NOT NULL THEN coalesce(so.s, 0.0) END AS account_standing_order_amount_sum
FROM r LEFT JOIN a USING (account_id)
LEFT JOIN tx ON tx.account_id = r.account_id AND tx.as_of = r.as_of
LEFT JOIN bal ON bal.account_id = r.account_id AND bal.as_of = r.as_of
LEFT JOIN so ON so.account_id = r.account_id
