-- Per device and UTC day of reading: readings, first and last reading time.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
)
SELECT device_id, CAST(to_timestamp(epoch_us(captured_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT capture_id)::BIGINT AS captures, min(captured_at) AS first_at, max(captured_at) AS last_at
FROM ranked WHERE rn = 1 AND device_id IS NOT NULL
GROUP BY 1, 2
