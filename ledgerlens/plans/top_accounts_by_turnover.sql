-- Ten accounts with the highest 30-day turnover per district.
WITH w AS (
    SELECT account_id, sum(amount) AS turnover FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t
    WHERE trans_date BETWEEN DATE '2025-11-30' - 30 AND DATE '2025-11-30' GROUP BY 1
), r AS (
    SELECT a.district_id, w.account_id, w.turnover,
           row_number() OVER (PARTITION BY a.district_id ORDER BY w.turnover DESC, w.account_id) AS rk
    FROM w JOIN account a USING (account_id) WHERE w.turnover > 0
)
SELECT district_id, CAST(rk AS INT) AS rank, account_id, turnover FROM r WHERE rk <= 10
