-- The ledger read back from text equals the ledger.
SELECT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account FROM trans
