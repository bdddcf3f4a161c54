-- Active-loan exposure per account for statuses A and C.
SELECT account_id, count(DISTINCT loan_id) AS n_loans, CAST(sum(amount) AS DOUBLE) AS principal,
       sum(payments) AS monthly_payments
FROM loan WHERE status IN ('A', 'C') GROUP BY 1
