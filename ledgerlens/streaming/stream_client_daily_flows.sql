-- Daily credit and debit per client over linked accounts, one row per trans_id.
SELECT p.client_id, t.trans_date,
       coalesce(sum(CASE WHEN t.type = 'CREDIT' THEN t.amount END), 0.0) AS credit,
       coalesce(sum(CASE WHEN t.type = 'DEBIT' THEN t.amount END), 0.0) AS debit,
       count(*) AS n_rows
FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t JOIN (SELECT DISTINCT client_id, account_id FROM disp) p USING (account_id)
WHERE t.trans_date IS NOT NULL GROUP BY 1, 2
