-- Runs of days up to 2025-12-31 on which two or more accounts of a household are overdrawn.
WITH RECURSIVE link AS (
    SELECT client_id, account_id FROM disp WHERE client_id IS NOT NULL AND account_id IS NOT NULL
    UNION
    SELECT client_id, account_id FROM mandate WHERE client_id IS NOT NULL AND account_id IS NOT NULL
), reach AS (
    SELECT client_id, client_id AS other FROM link
    UNION
    SELECT r.client_id, b.client_id FROM reach r
    JOIN link a ON a.client_id = r.other JOIN link b ON b.account_id = a.account_id
), home AS (
    SELECT client_id, min(other) AS household_id FROM reach GROUP BY 1
), acc AS (
    SELECT DISTINCT household_id, account_id FROM home JOIN link USING (client_id)
), t AS (
    SELECT *, CASE WHEN date BETWEEN 0 AND 999999
                   THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date
    FROM trans
), eod AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS balance
    FROM t WHERE trans_date <= DATE '2025-12-31' GROUP BY 1, 2
), calendar AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series((SELECT CAST(min(trans_date) AS TIMESTAMP) FROM eod), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
), grid AS (
    SELECT household_id, account_id, day FROM acc CROSS JOIN calendar
), red AS (
    SELECT g.household_id, g.account_id, g.day, e.balance
    FROM grid g ASOF JOIN eod e ON g.account_id = e.account_id AND g.day >= e.trans_date
    WHERE e.balance < 0
), strained AS (
    SELECT household_id, day, sum(balance) AS total FROM red GROUP BY 1, 2 HAVING count(*) >= 2
), run AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY household_id ORDER BY day) AS INTEGER) AS island FROM strained
)
SELECT household_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT account_id) AS n_accounts,
       min(total) AS lowest_total
FROM run JOIN red USING (household_id, day) GROUP BY household_id, island
