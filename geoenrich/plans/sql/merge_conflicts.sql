-- Distinct deliveries of stored captures whose device or coordinate differ from the stored row.
WITH d AS (SELECT DISTINCT * FROM capture_uploads),
x AS (
  SELECT d.capture_id, d.received_at,
         concat_ws(',',
           CASE WHEN d.device_id IS DISTINCT FROM c.device_id THEN 'device_id' END,
           CASE WHEN d.easting IS DISTINCT FROM c.easting THEN 'easting' END,
           CASE WHEN d.northing IS DISTINCT FROM c.northing THEN 'northing' END) AS which_differ
  FROM d JOIN gcp_captures c ON c.id = d.capture_id
)
SELECT capture_id, received_at, which_differ FROM x WHERE which_differ <> ''
