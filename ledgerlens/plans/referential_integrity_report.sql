-- Orphaned and NULL foreign keys per relationship.
SELECT 'disp.client_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.client_id IS NOT NULL AND c.client_id NOT IN (SELECT client_id FROM client WHERE client_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.client_id IS NULL) AS null_keys
FROM disp c
UNION ALL
SELECT 'disp.account_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_keys
FROM disp c
UNION ALL
SELECT 'card.disp_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.disp_id IS NOT NULL AND c.disp_id NOT IN (SELECT disp_id FROM disp WHERE disp_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.disp_id IS NULL) AS null_keys
FROM card c
UNION ALL
SELECT 'loan.account_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_keys
FROM loan c
UNION ALL
SELECT 'standing_order.account_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_keys
FROM standing_order c
UNION ALL
SELECT 'trans.account_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.account_id IS NULL) AS null_keys
FROM trans c
UNION ALL
SELECT 'client.district_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.district_id IS NOT NULL AND c.district_id NOT IN (SELECT A1 FROM district WHERE A1 IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.district_id IS NULL) AS null_keys
FROM client c
UNION ALL
SELECT 'account.district_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.district_id IS NOT NULL AND c.district_id NOT IN (SELECT A1 FROM district WHERE A1 IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE c.district_id IS NULL) AS null_keys
FROM account c
