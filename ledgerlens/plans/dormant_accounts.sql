-- Accounts without a posting in the 90 days up to 2025-11-30.
WITH t AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans),
last AS (
    SELECT account_id, max(trans_date) AS d, arg_max(balance, (trans_date, trans_id)) AS b
    FROM t WHERE trans_date <= DATE '2025-11-30' GROUP BY 1
)
SELECT a.account_id, last.d AS last_posting_date, last.b AS last_balance,
       CAST(date_diff('day', last.d, DATE '2025-11-30') AS BIGINT) AS days_idle
FROM account a LEFT JOIN last USING (account_id)
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.account_id = a.account_id AND t.trans_date BETWEEN DATE '2025-11-30' - 90 AND DATE '2025-11-30')
