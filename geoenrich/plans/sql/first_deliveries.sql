-- One row per capture of the feed: its earliest-received delivery and how many deliveries it had.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY capture_id) AS deliveries
  FROM capture_uploads
)
SELECT capture_id, device_id, easting, northing, captured_at, received_at, deliveries::BIGINT AS deliveries
FROM ranked WHERE rn = 1
