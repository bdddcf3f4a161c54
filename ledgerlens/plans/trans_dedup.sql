-- One raw ledger row per trans_id.
SELECT DISTINCT ON (trans_id) trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account
FROM trans ORDER BY trans_id
