-- Mean and population deviation of monthly net flow, 2024-12 to 2025-11, empty months as 0.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) u WHERE trans_date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'),
mon AS (
    SELECT account_id, strftime(trans_date, '%Y-%m') AS m,
           coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount ELSE -amount END), 0.0) AS net
    FROM t GROUP BY 1, 2
),
months AS (SELECT strftime(d, '%Y-%m') AS m FROM generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH) g(d)),
grid AS (
    SELECT a.account_id, months.m, coalesce(mon.net, 0.0) AS net
    FROM (SELECT DISTINCT account_id FROM mon) a CROSS JOIN months LEFT JOIN mon USING (account_id, m)
)
SELECT g.account_id, avg(g.net) AS mean_net, stddev_pop(g.net) AS std_net,
       (SELECT count(*) FROM mon WHERE mon.account_id = g.account_id) AS months_active
FROM grid g GROUP BY 1
