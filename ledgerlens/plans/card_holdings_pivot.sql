-- Distinct cards by type per client in disp.
WITH h AS (SELECT DISTINCT d.client_id, c.card_id, c.type FROM disp d JOIN card c USING (disp_id))
SELECT cl.client_id,
       count(DISTINCT CASE WHEN h.type = 'classic' THEN h.card_id END) AS classic,
       count(DISTINCT CASE WHEN h.type = 'junior' THEN h.card_id END) AS junior,
       count(DISTINCT CASE WHEN h.type = 'gold' THEN h.card_id END) AS gold,
       count(DISTINCT h.card_id) AS total
FROM (SELECT DISTINCT client_id FROM disp) cl LEFT JOIN h USING (client_id)
GROUP BY 1
