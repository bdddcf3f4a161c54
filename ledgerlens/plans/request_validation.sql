-- Servable requests, one per request_id.
SELECT r.* FROM (SELECT DISTINCT ON (request_id) * FROM feature_request ORDER BY request_id) r
WHERE r.event_timestamp IS NOT NULL
  AND r.client_id IN (SELECT client_id FROM client)
  AND r.account_id IN (SELECT account_id FROM account)
  AND (r.loan_id IS NULL OR r.loan_id IN (SELECT loan_id FROM loan))
