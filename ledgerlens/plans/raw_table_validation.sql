-- Failing rows per raw table and check.
SELECT 'district' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM district GROUP BY A1) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM district) AS total_rows
UNION ALL
SELECT 'district', 'null_value', (SELECT count(*) FROM district WHERE A1 IS NULL OR A2 IS NULL OR A3 IS NULL OR A4 IS NULL OR A5 IS NULL OR A6 IS NULL OR A7 IS NULL OR A8 IS NULL OR A9 IS NULL OR A10 IS NULL OR A11 IS NULL OR A12 IS NULL OR A13 IS NULL OR A14 IS NULL OR A15 IS NULL OR A16 IS NULL), (SELECT count(*) FROM district)
UNION ALL
SELECT 'district', 'bad_date', (SELECT count(*) FROM district WHERE false), (SELECT count(*) FROM district)
UNION ALL
SELECT 'district', 'bad_code', (SELECT count(*) FROM district WHERE false), (SELECT count(*) FROM district)
UNION ALL
SELECT 'client' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM client GROUP BY client_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM client) AS total_rows
UNION ALL
SELECT 'client', 'null_value', (SELECT count(*) FROM client WHERE client_id IS NULL OR birth_number IS NULL OR district_id IS NULL), (SELECT count(*) FROM client)
UNION ALL
SELECT 'client', 'bad_date', (SELECT count(*) FROM client WHERE false), (SELECT count(*) FROM client)
UNION ALL
SELECT 'client', 'bad_code', (SELECT count(*) FROM client WHERE false), (SELECT count(*) FROM client)
UNION ALL
SELECT 'account' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM account GROUP BY account_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM account) AS total_rows
UNION ALL
SELECT 'account', 'null_value', (SELECT count(*) FROM account WHERE account_id IS NULL OR district_id IS NULL OR frequency IS NULL OR date IS NULL), (SELECT count(*) FROM account)
UNION ALL
SELECT 'account', 'bad_date', (SELECT count(*) FROM account WHERE date IS NOT NULL AND CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END IS NULL), (SELECT count(*) FROM account)
UNION ALL
SELECT 'account', 'bad_code', (SELECT count(*) FROM account WHERE false), (SELECT count(*) FROM account)
UNION ALL
SELECT 'disp' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM disp GROUP BY disp_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM disp) AS total_rows
UNION ALL
SELECT 'disp', 'null_value', (SELECT count(*) FROM disp WHERE disp_id IS NULL OR client_id IS NULL OR account_id IS NULL OR type IS NULL), (SELECT count(*) FROM disp)
UNION ALL
SELECT 'disp', 'bad_date', (SELECT count(*) FROM disp WHERE false), (SELECT count(*) FROM disp)
UNION ALL
SELECT 'disp', 'bad_code', (SELECT count(*) FROM disp WHERE type IS NOT NULL AND type NOT IN ('OWNER', 'DISPONENT')), (SELECT count(*) FROM disp)
UNION ALL
SELECT 'card' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM card GROUP BY card_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM card) AS total_rows
UNION ALL
SELECT 'card', 'null_value', (SELECT count(*) FROM card WHERE card_id IS NULL OR disp_id IS NULL OR type IS NULL OR issued IS NULL), (SELECT count(*) FROM card)
UNION ALL
SELECT 'card', 'bad_date', (SELECT count(*) FROM card WHERE issued IS NOT NULL AND (CASE WHEN regexp_full_match(issued, '[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime('20' || issued, '%Y%m%d %H:%M:%S') END) IS NULL), (SELECT count(*) FROM card)
UNION ALL
SELECT 'card', 'bad_code', (SELECT count(*) FROM card WHERE type IS NOT NULL AND type NOT IN ('classic', 'junior', 'gold')), (SELECT count(*) FROM card)
UNION ALL
SELECT 'loan' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM loan GROUP BY loan_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM loan) AS total_rows
UNION ALL
SELECT 'loan', 'null_value', (SELECT count(*) FROM loan WHERE loan_id IS NULL OR account_id IS NULL OR date IS NULL OR amount IS NULL OR duration IS NULL OR payments IS NULL OR status IS NULL), (SELECT count(*) FROM loan)
UNION ALL
SELECT 'loan', 'bad_date', (SELECT count(*) FROM loan WHERE date IS NOT NULL AND CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END IS NULL), (SELECT count(*) FROM loan)
UNION ALL
SELECT 'loan', 'bad_code', (SELECT count(*) FROM loan WHERE status IS NOT NULL AND status NOT IN ('A', 'B', 'C', 'D')), (SELECT count(*) FROM loan)
UNION ALL
SELECT 'standing_order' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM standing_order GROUP BY order_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM standing_order) AS total_rows
UNION ALL
SELECT 'standing_order', 'null_value', (SELECT count(*) FROM standing_order WHERE order_id IS NULL OR account_id IS NULL OR bank_to IS NULL OR account_to IS NULL OR amount IS NULL OR k_symbol IS NULL), (SELECT count(*) FROM standing_order)
UNION ALL
SELECT 'standing_order', 'bad_date', (SELECT count(*) FROM standing_order WHERE false), (SELECT count(*) FROM standing_order)
UNION ALL
SELECT 'standing_order', 'bad_code', (SELECT count(*) FROM standing_order WHERE false), (SELECT count(*) FROM standing_order)
UNION ALL
SELECT 'trans' AS table_name, 'repeated_key' AS "check", CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM trans GROUP BY trans_id) g WHERE n > 1), 0) AS BIGINT) AS failing_rows, (SELECT count(*) FROM trans) AS total_rows
UNION ALL
SELECT 'trans', 'null_value', (SELECT count(*) FROM trans WHERE trans_id IS NULL OR account_id IS NULL OR date IS NULL OR type IS NULL OR operation IS NULL OR amount IS NULL OR balance IS NULL OR k_symbol IS NULL OR bank IS NULL OR account IS NULL), (SELECT count(*) FROM trans)
UNION ALL
SELECT 'trans', 'bad_date', (SELECT count(*) FROM trans WHERE date IS NOT NULL AND CASE WHEN date BETWEEN 0 AND 999999 THEN CAST(try_strptime('20' || lpad(CAST(date AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE) END IS NULL), (SELECT count(*) FROM trans)
UNION ALL
SELECT 'trans', 'bad_code', (SELECT count(*) FROM trans WHERE type IS NOT NULL AND type NOT IN ('CREDIT', 'DEBIT', 'WITHDRAWAL')), (SELECT count(*) FROM trans)
