-- Monthly flows per client over linked accounts.
WITH x AS (
    SELECT p.client_id, strftime(t.trans_date, '%Y-%m') AS month, t.type, t.amount
    FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t JOIN (SELECT DISTINCT client_id, account_id FROM disp) p USING (account_id)
    WHERE t.trans_date IS NOT NULL
)
SELECT client_id, month,
       coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) AS credit,
       coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS debit,
       coalesce(sum(CASE WHEN type NOT IN ('CREDIT', 'DEBIT') THEN amount END), 0.0) AS other,
       coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) - coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS net,
       count(*) AS n_rows
FROM x GROUP BY 1, 2
