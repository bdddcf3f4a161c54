-- Each account's 30-day totals given in full to every linked client.
WITH w AS (
    SELECT account_id, count(*) AS n_rows, coalesce(sum(amount), 0.0) AS amount_sum,
           coalesce(sum(CASE WHEN type = 'CREDIT' THEN amount END), 0.0) AS credit_amount,
           coalesce(sum(CASE WHEN type = 'DEBIT' THEN amount END), 0.0) AS debit_amount
    FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date BETWEEN DATE '2025-11-30' - 30 AND DATE '2025-11-30' GROUP BY 1
)
SELECT p.client_id, p.account_id, w.n_rows, w.amount_sum, w.credit_amount, w.debit_amount
FROM (SELECT DISTINCT client_id, account_id FROM disp) p JOIN w USING (account_id)
