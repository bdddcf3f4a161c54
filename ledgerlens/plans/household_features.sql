-- Households: clients joined by any chain of dispositions and mandates; each account counts once.
WITH RECURSIVE link AS (
    SELECT client_id, account_id FROM disp WHERE client_id IS NOT NULL AND account_id IS NOT NULL
    UNION
    SELECT client_id, account_id FROM mandate WHERE client_id IS NOT NULL AND account_id IS NOT NULL
), reach AS (
    SELECT client_id, client_id AS other FROM link
    UNION
    SELECT r.client_id, b.client_id FROM reach r
    JOIN link a ON a.client_id = r.other JOIN link b ON b.account_id = a.account_id
), home AS (
    SELECT client_id, min(other) AS household_id FROM reach GROUP BY 1
), acc AS (
    SELECT DISTINCT household_id, account_id FROM home JOIN link USING (client_id)
), t AS (
    SELECT *, CASE WHEN date BETWEEN 0 AND 999999
                   THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END AS trans_date
    FROM trans
), w AS (
    SELECT * FROM t WHERE trans_date BETWEEN DATE '2025-11-30' - 30 AND DATE '2025-11-30'
), eod AS (
    SELECT account_id, trans_date, arg_max(balance, trans_id) AS closing FROM w GROUP BY 1, 2
), bal AS (
    SELECT account_id, avg(closing) AS balance FROM eod GROUP BY 1
), flow AS (
    SELECT account_id, count(*) AS n, sum(amount) FILTER (type = 'CREDIT') AS credit,
           sum(amount) FILTER (type = 'DEBIT') AS debit
    FROM w GROUP BY 1
), lo AS (
    SELECT account_id, count(*) AS n_loans, sum(amount) AS loan_amount FROM loan WHERE status IN ('A', 'C') GROUP BY 1
), sums AS (
    SELECT household_id, count(*) AS n_accounts, coalesce(sum(balance), 0.0) AS balance, coalesce(sum(n), 0) AS n,
           coalesce(sum(credit), 0.0) AS credit, coalesce(sum(debit), 0.0) AS debit,
           coalesce(sum(n_loans), 0) AS n_loans, coalesce(sum(loan_amount), 0.0) AS loan_amount
    FROM acc LEFT JOIN bal USING (account_id) LEFT JOIN flow USING (account_id) LEFT JOIN lo USING (account_id)
    GROUP BY 1
), sizes AS (
    SELECT household_id, count(*) AS n_clients FROM home GROUP BY 1
)
SELECT household_id, DATE '2025-11-30' AS feature_date, n_clients, n_accounts, balance AS total_avg_balance_30d,
       CAST(n AS BIGINT) AS txn_count_30d, credit AS credit_amount_30d, debit AS debit_amount_30d,
       credit - debit AS net_cashflow_30d, CAST(n_loans AS BIGINT) AS active_loans,
       CAST(loan_amount AS DOUBLE) AS active_loan_amount
FROM sizes JOIN sums USING (household_id)
