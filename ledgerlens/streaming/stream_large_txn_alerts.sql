-- One alert per large outgoing transaction.
SELECT DISTINCT ON (trans_id) trans_id, account_id, date, type, amount
FROM trans WHERE type IN ('DEBIT', 'WITHDRAWAL') AND amount >= 50000.00 ORDER BY trans_id
