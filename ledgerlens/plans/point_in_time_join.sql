-- Newest end-of-day balance per request within a 30-day time-to-live.
WITH f AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS balance, CAST(trans_date AS TIMESTAMP) AS ft
    FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date IS NOT NULL GROUP BY 1, 2
), j AS (
    SELECT r.request_id, r.account_id, r.event_timestamp, f.trans_date, f.balance, f.ft
    FROM feature_request r ASOF LEFT JOIN f ON r.account_id = f.account_id AND r.event_timestamp >= f.ft
)
SELECT request_id, account_id, event_timestamp,
       CASE WHEN ft >= event_timestamp - INTERVAL 30 DAY THEN trans_date END AS balance_date,
       CASE WHEN ft >= event_timestamp - INTERVAL 30 DAY THEN balance END AS balance
FROM j
