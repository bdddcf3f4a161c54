-- Age of the newest month-end snapshot at or before each request, per view.
WITH d AS (SELECT CAST(CAST(x AS DATE) - 1 AS DATE) AS feature_date FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(x)),
sa AS (SELECT a.account_id, d.feature_date, CAST(d.feature_date AS TIMESTAMP) AS t FROM account a CROSS JOIN d),
sl AS (SELECT l.loan_id, d.feature_date, CAST(d.feature_date AS TIMESTAMP) AS t FROM loan l CROSS JOIN d),
ja AS (SELECT r.request_id, r.event_timestamp, s.feature_date FROM feature_request r ASOF LEFT JOIN sa s ON s.account_id = r.account_id AND r.event_timestamp >= s.t),
jl AS (SELECT r.request_id, r.event_timestamp, s.feature_date FROM feature_request r ASOF LEFT JOIN sl s ON s.loan_id = r.loan_id AND r.event_timestamp >= s.t)
SELECT request_id, 'account' AS view, feature_date AS snapshot_date,
       CAST(date_diff('day', feature_date, CAST(event_timestamp AS DATE)) AS BIGINT) AS age_days,
       CASE WHEN feature_date IS NOT NULL THEN CAST(feature_date AS TIMESTAMP) < event_timestamp - INTERVAL 30 DAY END AS stale
FROM ja
UNION ALL
SELECT request_id, 'loan', feature_date,
       CAST(date_diff('day', feature_date, CAST(event_timestamp AS DATE)) AS BIGINT),
       CASE WHEN feature_date IS NOT NULL THEN CAST(feature_date AS TIMESTAMP) < event_timestamp - INTERVAL 30 DAY END
FROM jl
