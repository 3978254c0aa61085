-- Captures whose first delivery arrived more than an hour after the reading.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
)
SELECT capture_id, device_id, captured_at, received_at,
       (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 AS delay_seconds
FROM ranked
WHERE rn = 1 AND epoch_us(received_at) - epoch_us(captured_at) > 3600000000
