-- Raw yyMMdd dates of accounts, loans and ledger rows with their parsed dates.
SELECT 'account' AS source, account_id AS row_id, date AS raw_date, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS parsed_date FROM account
UNION ALL
SELECT 'loan', loan_id, date, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END FROM loan
UNION ALL
SELECT 'trans', trans_id, date, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END FROM trans
