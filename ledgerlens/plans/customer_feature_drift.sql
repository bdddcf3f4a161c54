-- Mean shift and share of clients whose value changed between 2025-10-31 and 2025-11-30.
WITH h AS (WITH d AS (SELECT DATE '2025-10-31' AS feature_date UNION ALL SELECT DATE '2025-11-30'),
t AS (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date FROM trans),
w AS (SELECT d.feature_date, t.* FROM d JOIN t ON t.trans_date BETWEEN d.feature_date - 30 AND d.feature_date),
eod AS (SELECT feature_date, account_id, trans_date, arg_max(balance, trans_id) AS closing FROM w GROUP BY 1, 2, 3),
acc AS (SELECT account_id, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS opened_date FROM account),
links AS (
    SELECT client_id, account_id, bool_or(type = 'OWNER') AS is_owner, bool_or(type = 'DISPONENT') AS is_disp
    FROM disp GROUP BY 1, 2
),
pairs AS (
    SELECT d.feature_date, x.client_id, x.account_id, x.is_owner, x.is_disp
    FROM d CROSS JOIN links x LEFT JOIN acc a ON a.account_id = x.account_id
),
roles AS (
    SELECT p.feature_date, p.client_id, count(*) AS n_acc, count(*) FILTER (WHERE p.is_owner) AS n_own,
           count(*) FILTER (WHERE p.is_disp) AS n_disp, min(a.opened_date) AS first_opened
    FROM pairs p LEFT JOIN acc a USING (account_id) GROUP BY 1, 2
),
issued AS (SELECT card_id, disp_id, CASE WHEN regexp_full_match(issued, '[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime('20' || issued, '%Y%m%d %H:%M:%S') END AS issued FROM card),
cards AS (
    SELECT d.feature_date, x.client_id, count(DISTINCT k.card_id) AS n_cards, max(k.issued) AS last_issued
    FROM d CROSS JOIN disp x JOIN issued k ON k.disp_id = x.disp_id
    GROUP BY 1, 2
),
bal AS (
    SELECT e.feature_date, p.client_id, avg(e.closing) AS avg_b, max(e.closing) AS max_b
    FROM eod e JOIN pairs p USING (feature_date, account_id) GROUP BY 1, 2
),
tx AS (
    SELECT w.feature_date, p.client_id, count(*) AS n, sum(w.amount) AS s, avg(w.amount) AS m,
           coalesce(sum(CASE WHEN w.type = 'CREDIT' THEN w.amount END), 0) AS cr,
           coalesce(sum(CASE WHEN w.type = 'DEBIT' THEN w.amount END), 0) AS db,
           coalesce(sum(CASE WHEN w.k_symbol = 'SALARY' THEN w.amount END), 0) AS sal
    FROM w JOIN pairs p USING (feature_date, account_id) GROUP BY 1, 2
),
loans AS (
    SELECT p.feature_date, p.client_id, count(DISTINCT l.loan_id) AS n, sum(l.amount) AS s
    FROM pairs p JOIN (SELECT *, CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS start_date FROM loan) l USING (account_id)
    WHERE l.status IN ('A', 'C') GROUP BY 1, 2
),
orders AS (
    SELECT p.feature_date, p.client_id, sum(o.amount) AS s FROM pairs p JOIN standing_order o USING (account_id) GROUP BY 1, 2
),
births AS (
    SELECT client_id,
           CASE WHEN regexp_full_match(birth_number, '[0-9]{6}') THEN
               try_strptime(CAST(CASE WHEN CAST(substr(birth_number, 1, 2) AS INT) >= 54 THEN 1900 ELSE 2000 END
                                 + CAST(substr(birth_number, 1, 2) AS INT) AS VARCHAR)
                            || substr(birth_number, 3, 4), '%Y%m%d') END AS born
    FROM client
)
SELECT c.client_id, d.feature_date,
       CAST(floor(date_diff('day', CAST(b.born AS DATE), d.feature_date) / 365.25) AS BIGINT) AS customer_age_years,
       CAST(date_diff('day', r.first_opened, d.feature_date) AS BIGINT) AS customer_tenure_days,
       CAST(coalesce(r.n_acc, 0) AS BIGINT) AS customer_num_accounts,
       CAST(coalesce(r.n_own, 0) AS BIGINT) AS customer_num_owner_accounts,
       CAST(coalesce(r.n_disp, 0) AS BIGINT) AS customer_num_disponent_accounts,
       CAST(CASE WHEN coalesce(k.n_cards, 0) > 0 THEN 1 ELSE 0 END AS BIGINT) AS customer_has_card_flag,
       CAST(coalesce(k.n_cards, 0) AS BIGINT) AS customer_num_cards,
       CAST(date_diff('day', CAST(k.last_issued AS DATE), d.feature_date) AS BIGINT) AS customer_card_recency_days,
       coalesce(bl.avg_b, 0.0) AS customer_avg_account_balance_30d,
       coalesce(bl.max_b, 0.0) AS customer_max_account_balance_30d,
       CAST(coalesce(tx.n, 0) AS BIGINT) AS customer_total_txn_count_30d,
       coalesce(tx.s, 0.0) AS customer_total_txn_amount_30d,
       coalesce(tx.m, 0.0) AS customer_avg_txn_amount_30d,
       coalesce(tx.cr, 0.0) AS customer_credit_txn_amount_30d,
       coalesce(tx.db, 0.0) AS customer_debit_txn_amount_30d,
       coalesce(tx.cr, 0.0) - coalesce(tx.db, 0.0) AS customer_net_cashflow_30d,
       coalesce(tx.sal, 0.0) AS customer_salary_inflow_30d,
       CAST(coalesce(lo.n, 0) AS BIGINT) AS customer_loan_count_active,
       coalesce(CAST(lo.s AS DOUBLE), 0.0) AS customer_total_loan_amount_active,
       coalesce(o.s, 0.0) AS customer_standing_order_amount_monthly
FROM client c CROSS JOIN d
LEFT JOIN births b USING (client_id)
LEFT JOIN roles r USING (client_id, feature_date) LEFT JOIN cards k USING (client_id, feature_date)
LEFT JOIN bal bl USING (client_id, feature_date) LEFT JOIN tx USING (client_id, feature_date)
LEFT JOIN loans lo USING (client_id, feature_date) LEFT JOIN orders o USING (client_id, feature_date)
),
b AS (SELECT * FROM (SELECT client_id, CAST(customer_age_years AS DOUBLE) AS customer_age_years, CAST(customer_tenure_days AS DOUBLE) AS customer_tenure_days, CAST(customer_num_accounts AS DOUBLE) AS customer_num_accounts, CAST(customer_num_owner_accounts AS DOUBLE) AS customer_num_owner_accounts, CAST(customer_num_disponent_accounts AS DOUBLE) AS customer_num_disponent_accounts, CAST(customer_has_card_flag AS DOUBLE) AS customer_has_card_flag, CAST(customer_num_cards AS DOUBLE) AS customer_num_cards, CAST(customer_card_recency_days AS DOUBLE) AS customer_card_recency_days, CAST(customer_avg_account_balance_30d AS DOUBLE) AS customer_avg_account_balance_30d, CAST(customer_max_account_balance_30d AS DOUBLE) AS customer_max_account_balance_30d, CAST(customer_total_txn_count_30d AS DOUBLE) AS customer_total_txn_count_30d, CAST(customer_total_txn_amount_30d AS DOUBLE) AS customer_total_txn_amount_30d, CAST(customer_avg_txn_amount_30d AS DOUBLE) AS customer_avg_txn_amount_30d, CAST(customer_credit_txn_amount_30d AS DOUBLE) AS customer_credit_txn_amount_30d, CAST(customer_debit_txn_amount_30d AS DOUBLE) AS customer_debit_txn_amount_30d, CAST(customer_net_cashflow_30d AS DOUBLE) AS customer_net_cashflow_30d, CAST(customer_salary_inflow_30d AS DOUBLE) AS customer_salary_inflow_30d, CAST(customer_loan_count_active AS DOUBLE) AS customer_loan_count_active, CAST(customer_total_loan_amount_active AS DOUBLE) AS customer_total_loan_amount_active, CAST(customer_standing_order_amount_monthly AS DOUBLE) AS customer_standing_order_amount_monthly FROM h WHERE feature_date = DATE '2025-10-31') UNPIVOT INCLUDE NULLS (v FOR feature IN (customer_age_years, customer_tenure_days, customer_num_accounts, customer_num_owner_accounts, customer_num_disponent_accounts, customer_has_card_flag, customer_num_cards, customer_card_recency_days, customer_avg_account_balance_30d, customer_max_account_balance_30d, customer_total_txn_count_30d, customer_total_txn_amount_30d, customer_avg_txn_amount_30d, customer_credit_txn_amount_30d, customer_debit_txn_amount_30d, customer_net_cashflow_30d, customer_salary_inflow_30d, customer_loan_count_active, customer_total_loan_amount_active, customer_standing_order_amount_monthly))),
a AS (SELECT * FROM (SELECT client_id, CAST(customer_age_years AS DOUBLE) AS customer_age_years, CAST(customer_tenure_days AS DOUBLE) AS customer_tenure_days, CAST(customer_num_accounts AS DOUBLE) AS customer_num_accounts, CAST(customer_num_owner_accounts AS DOUBLE) AS customer_num_owner_accounts, CAST(customer_num_disponent_accounts AS DOUBLE) AS customer_num_disponent_accounts, CAST(customer_has_card_flag AS DOUBLE) AS customer_has_card_flag, CAST(customer_num_cards AS DOUBLE) AS customer_num_cards, CAST(customer_card_recency_days AS DOUBLE) AS customer_card_recency_days, CAST(customer_avg_account_balance_30d AS DOUBLE) AS customer_avg_account_balance_30d, CAST(customer_max_account_balance_30d AS DOUBLE) AS customer_max_account_balance_30d, CAST(customer_total_txn_count_30d AS DOUBLE) AS customer_total_txn_count_30d, CAST(customer_total_txn_amount_30d AS DOUBLE) AS customer_total_txn_amount_30d, CAST(customer_avg_txn_amount_30d AS DOUBLE) AS customer_avg_txn_amount_30d, CAST(customer_credit_txn_amount_30d AS DOUBLE) AS customer_credit_txn_amount_30d, CAST(customer_debit_txn_amount_30d AS DOUBLE) AS customer_debit_txn_amount_30d, CAST(customer_net_cashflow_30d AS DOUBLE) AS customer_net_cashflow_30d, CAST(customer_salary_inflow_30d AS DOUBLE) AS customer_salary_inflow_30d, CAST(customer_loan_count_active AS DOUBLE) AS customer_loan_count_active, CAST(customer_total_loan_amount_active AS DOUBLE) AS customer_total_loan_amount_active, CAST(customer_standing_order_amount_monthly AS DOUBLE) AS customer_standing_order_amount_monthly FROM h WHERE feature_date = DATE '2025-11-30') UNPIVOT INCLUDE NULLS (v FOR feature IN (customer_age_years, customer_tenure_days, customer_num_accounts, customer_num_owner_accounts, customer_num_disponent_accounts, customer_has_card_flag, customer_num_cards, customer_card_recency_days, customer_avg_account_balance_30d, customer_max_account_balance_30d, customer_total_txn_count_30d, customer_total_txn_amount_30d, customer_avg_txn_amount_30d, customer_credit_txn_amount_30d, customer_debit_txn_amount_30d, customer_net_cashflow_30d, customer_salary_inflow_30d, customer_loan_count_active, customer_total_loan_amount_active, customer_standing_order_amount_monthly)))
SELECT coalesce(b.feature, a.feature) AS feature, avg(b.v) AS mean_before, avg(a.v) AS mean_after,
       count(*) FILTER (WHERE b.v IS DISTINCT FROM a.v) / count(*) AS changed_share
FROM b FULL JOIN a ON a.client_id = b.client_id AND a.feature = b.feature
GROUP BY 1
