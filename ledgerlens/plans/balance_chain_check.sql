-- Postings whose balance does not follow from the previous balance and amount.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) u WHERE trans_date IS NOT NULL AND amount IS NOT NULL),
c AS (
    SELECT *, lag(balance) OVER (PARTITION BY account_id ORDER BY trans_date, trans_id) AS previous_balance FROM t
), e AS (
    SELECT *, CASE WHEN type = 'CREDIT' THEN previous_balance + amount ELSE previous_balance - amount END AS expected_balance
    FROM c WHERE previous_balance IS NOT NULL
)
SELECT trans_id, account_id, trans_date, previous_balance, expected_balance, balance
FROM e WHERE abs(balance - expected_balance) > 0.005
