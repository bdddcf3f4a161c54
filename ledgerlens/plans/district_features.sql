-- Regional aggregates per district as of 2025-11-30.
WITH inflow AS (
    SELECT a.district_id, sum(t.amount) AS s
    FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t JOIN account a USING (account_id)
    WHERE t.type = 'CREDIT' AND t.trans_date BETWEEN DATE '2025-11-30' - 30 AND DATE '2025-11-30' GROUP BY 1
), loans AS (
    SELECT a.district_id, count(*) AS n, count(*) FILTER (WHERE l.status IN ('B', 'D')) AS bad
    FROM loan l JOIN account a USING (account_id) GROUP BY 1
)
SELECT d.A1 AS district_id,
       CAST(coalesce((SELECT count(*) FROM client c WHERE c.district_id = d.A1), 0) AS BIGINT) AS n_clients,
       CAST(coalesce((SELECT count(*) FROM account a WHERE a.district_id = d.A1), 0) AS BIGINT) AS n_accounts,
       CAST(coalesce(loans.n, 0) AS BIGINT) AS n_loans,
       CASE WHEN coalesce(loans.n, 0) > 0 THEN loans.bad / loans.n END AS bad_loan_share,
       coalesce(inflow.s, 0.0) AS inflow_30d
FROM district d LEFT JOIN loans ON loans.district_id = d.A1 LEFT JOIN inflow ON inflow.district_id = d.A1
