-- Loan totals by status, start year and district with subtotals and a grand total.
WITH l AS (
    SELECT l.status, year(CASE WHEN l.date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(l.date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END) AS start_year, a.district_id, l.amount, l.duration
    FROM loan l LEFT JOIN account a USING (account_id)
)
SELECT CAST(grouping(status) + grouping(start_year) + grouping(district_id) AS INT) AS level,
       status, CAST(start_year AS INT) AS start_year, CAST(district_id AS INT) AS district_id,
       count(*) AS n_loans, CAST(sum(amount) AS DOUBLE) AS total_amount, avg(duration) AS avg_duration
FROM l
GROUP BY GROUPING SETS ((status, start_year, district_id), (status, start_year), (status), ())
