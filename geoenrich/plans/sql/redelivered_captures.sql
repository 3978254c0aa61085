-- Captures delivered two or more times, their delivery span, and whether already stored.
SELECT u.capture_id, count(*)::BIGINT AS deliveries, min(u.received_at) AS first_received_at,
       max(u.received_at) AS last_received_at,
       EXISTS (SELECT 1 FROM gcp_captures c WHERE c.id = u.capture_id) AS already_stored
FROM capture_uploads u GROUP BY u.capture_id HAVING count(*) >= 2
