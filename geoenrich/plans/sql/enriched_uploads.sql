-- Every capture of the feed, from its earliest delivery, with a fresh WGS84 position when finite.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
bng_in AS (SELECT DISTINCT easting, northing FROM firsts),
{bng_wgs84}
SELECT f.capture_id, f.device_id, f.easting, f.northing, f.captured_at, o.lat AS latitude, o.lon AS longitude
FROM firsts f
LEFT JOIN bng_out o ON o.easting IS NOT DISTINCT FROM f.easting AND o.northing IS NOT DISTINCT FROM f.northing
