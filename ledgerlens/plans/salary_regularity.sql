-- Salary months, total and monthly mean per client, 2024-12 to 2025-11.
WITH s AS (
    SELECT * FROM (SELECT DISTINCT ON (trans_id) *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans ORDER BY trans_id) t
    WHERE k_symbol = 'SALARY' AND type = 'CREDIT' AND trans_date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'
), x AS (
    SELECT p.client_id, s.amount, strftime(s.trans_date, '%Y-%m') AS m
    FROM s JOIN (SELECT DISTINCT client_id, account_id FROM disp) p USING (account_id)
)
SELECT client_id, count(DISTINCT m) AS salary_months, sum(amount) AS salary_total,
       sum(amount) / count(DISTINCT m) AS mean_monthly_salary
FROM x GROUP BY 1
