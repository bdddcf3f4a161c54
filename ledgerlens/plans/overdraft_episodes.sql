-- Red days, longest red run and lowest balance over the 90 days to 2025-11-30.
WITH eod AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS bal
    FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date IS NOT NULL AND trans_date <= DATE '2025-11-30' GROUP BY 1, 2
), days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-11-30', INTERVAL 1 DAY) g(d)
), grid AS (
    SELECT a.account_id, days.day FROM (SELECT DISTINCT account_id FROM eod) a CROSS JOIN days
), bal AS (
    SELECT g.account_id, g.day, e.bal FROM grid g ASOF LEFT JOIN eod e ON g.account_id = e.account_id AND g.day >= e.trans_date
), isl AS (
    SELECT *, bal < 0 AS neg, sum(CASE WHEN bal < 0 THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY day) AS grp FROM bal
), runs AS (
    SELECT account_id, max(n) AS longest FROM (SELECT account_id, grp, count(*) AS n FROM isl WHERE neg GROUP BY 1, 2) r GROUP BY 1
)
SELECT i.account_id, CAST(count(*) FILTER (WHERE neg) AS BIGINT) AS negative_days,
       CAST(coalesce(max(runs.longest), 0) AS BIGINT) AS longest_run, min(bal) AS min_balance
FROM isl i LEFT JOIN runs USING (account_id) GROUP BY 1
