-- Enrichment with the arithmetic converter: latitude = easting / 1e6, longitude = northing / 1e6,
-- failing where easting + northing is divisible by 11.
WITH pk AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
ok AS (
  SELECT easting, northing, easting / 1e6 AS lat, northing / 1e6 AS lon FROM pk
  WHERE easting IS NOT NULL AND northing IS NOT NULL AND (easting + northing) % 11 <> 0
)
SELECT c.id, c.device_id, c.easting, c.northing,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lat ELSE c.latitude END AS latitude,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lon ELSE c.longitude END AS longitude
FROM gcp_captures c LEFT JOIN ok ON c.easting = ok.easting AND c.northing = ok.northing
