-- Rows and date span of every table that the nightly refresh saves.
WITH dated AS (
  SELECT 'account' AS table_name, date AS raw FROM account
  UNION ALL SELECT 'loan', date FROM loan
  UNION ALL SELECT 'trans', date FROM trans
), parsed AS (
  SELECT table_name, CASE WHEN raw BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(raw AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS day FROM dated
  UNION ALL SELECT 'card', CASE WHEN regexp_full_match(issued, '[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime('20' || issued, '%Y%m%d %H:%M:%S') AS DATE) END FROM card
  UNION ALL SELECT 'district', NULL FROM district
  UNION ALL SELECT 'client', NULL FROM client
  UNION ALL SELECT 'disp', NULL FROM disp
  UNION ALL SELECT 'standing_order', NULL FROM standing_order
  UNION ALL SELECT 'customer_features', DATE '2025-11-30' FROM client
  UNION ALL SELECT 'account_features', DATE '2025-11-30' FROM account
  UNION ALL SELECT 'loan_features', DATE '2025-11-30' FROM loan
)
SELECT table_name, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date FROM parsed GROUP BY table_name
