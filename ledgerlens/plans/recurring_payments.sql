-- Series of like postings with at least four payment days: median gap, regularity, next due day, median amount.
WITH t AS (
    SELECT DISTINCT trans_id, account_id, type, amount,
           CASE WHEN trim(coalesce(k_symbol, '')) = '' THEN '' ELSE k_symbol END AS purpose,
           coalesce(account, '') AS partner,
           CASE WHEN date BETWEEN 0 AND 999999
                THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date
    FROM trans
), p AS (
    SELECT * FROM t WHERE trans_date IS NOT NULL AND (purpose <> '' OR partner <> '')
), d AS (
    SELECT DISTINCT account_id, type, purpose, partner, trans_date FROM p
), g AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY account_id, type, purpose, partner ORDER BY trans_date) AS gap
    FROM d
), s AS (
    SELECT account_id, type, purpose, partner, count(*) AS n_days, CAST(median(gap) AS DOUBLE) AS interval_days,
           max(trans_date) AS last_day, list(gap) FILTER (gap IS NOT NULL) AS gaps
    FROM g GROUP BY ALL HAVING count(*) >= 4
), a AS (
    SELECT account_id, type, purpose, partner, median(amount) AS typical_amount FROM p GROUP BY ALL
)
SELECT s.account_id, s.type, s.purpose, s.partner, s.n_days, s.interval_days,
       len(list_filter(s.gaps, lambda x: abs(x - s.interval_days) <= 3)) / len(s.gaps) AS regular_share,
       s.last_day, s.last_day + CAST(floor(s.interval_days) AS INTEGER) AS next_expected, a.typical_amount
FROM s JOIN a ON s.account_id IS NOT DISTINCT FROM a.account_id AND s.type IS NOT DISTINCT FROM a.type
    AND s.purpose = a.purpose AND s.partner = a.partner
