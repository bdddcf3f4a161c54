-- Standing-order amounts by purpose per account, one row per order_id.
SELECT account_id,
       coalesce(sum(CASE WHEN k_symbol = 'INSURANCE' THEN amount END), 0.0) AS insurance,
       coalesce(sum(CASE WHEN k_symbol = 'HOUSEHOLD' THEN amount END), 0.0) AS household,
       coalesce(sum(CASE WHEN k_symbol = 'LEASING' THEN amount END), 0.0) AS leasing,
       coalesce(sum(CASE WHEN k_symbol = 'LOAN_PAYMENT' THEN amount END), 0.0) AS loan_payment,
       coalesce(sum(CASE WHEN k_symbol IS NULL OR trim(k_symbol) = '' THEN amount END), 0.0) AS unspecified,
       coalesce(sum(amount), 0.0) AS total,
       count(*) AS n_orders
FROM (SELECT DISTINCT ON (order_id) * FROM standing_order ORDER BY order_id) s
GROUP BY 1
