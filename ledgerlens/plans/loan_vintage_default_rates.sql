-- Share of loans in trouble per start quarter and duration.
WITH l AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS start_date FROM loan)
SELECT year(start_date) || '-Q' || quarter(start_date) AS start_quarter, CAST(duration AS INT) AS duration,
       count(*) AS n_loans, count(*) FILTER (WHERE status IN ('B', 'D')) AS n_bad,
       count(*) FILTER (WHERE status IN ('B', 'D')) / count(*) AS bad_share,
       CAST(sum(amount) AS DOUBLE) AS principal
FROM l WHERE start_date IS NOT NULL GROUP BY 1, 2
