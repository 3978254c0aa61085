-- Stored captures plus one row per feed capture not stored yet, from its earliest delivery.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
)
SELECT id, device_id, easting, northing, latitude, longitude FROM gcp_captures
UNION ALL
SELECT capture_id, device_id, easting, northing, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM ranked r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM gcp_captures c WHERE c.id = r.capture_id)
