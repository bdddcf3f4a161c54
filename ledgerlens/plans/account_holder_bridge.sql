-- Distinct client/account links with exact role flags.
SELECT client_id, account_id, bool_or(type = 'OWNER') AS is_owner, bool_or(type = 'DISPONENT') AS is_disponent,
       count(*) AS n_links
FROM disp GROUP BY client_id, account_id
