-- Balance of each account's latest posting by (date, id).
SELECT account_id, max(trans_date) AS trans_date, arg_max(trans_id, (trans_date, trans_id)) AS trans_id,
       arg_max(balance, (trans_date, trans_id)) AS balance
FROM (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans) t WHERE trans_date IS NOT NULL GROUP BY 1
