-- Bad ledger rows, one per trans_id, with the first failing reason.
WITH t AS (SELECT DISTINCT ON (trans_id) * FROM trans ORDER BY trans_id),
c AS (
    SELECT t.*,
           CASE WHEN CASE WHEN t.date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(t.date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END IS NULL THEN 'bad_date'
                WHEN t.account_id NOT IN (SELECT account_id FROM account) THEN 'unknown_account'
                WHEN t.amount IS NULL THEN 'null_amount'
                WHEN t.type IS NULL OR t.type NOT IN ('CREDIT', 'DEBIT', 'WITHDRAWAL') THEN 'bad_type' END AS reason
    FROM t
)
SELECT trans_id, reason, account_id, date, type, amount, balance FROM c WHERE reason IS NOT NULL
