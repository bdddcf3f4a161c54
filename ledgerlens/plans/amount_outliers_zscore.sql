-- Postings above their account's mean plus three sample deviations.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) u WHERE amount IS NOT NULL),
s AS (
    SELECT account_id, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount
    FROM t GROUP BY 1 HAVING count(*) >= 10 AND stddev_samp(amount) > 0
)
SELECT t.trans_id, t.account_id, t.amount, s.mean_amount, s.std_amount, (t.amount - s.mean_amount) / s.std_amount AS z
FROM t JOIN s USING (account_id) WHERE t.amount > s.mean_amount + 3 * s.std_amount
