-- Stored positions more than 10 m (haversine, mean Earth radius) from a fresh conversion.
WITH considered AS (
  SELECT * FROM gcp_captures
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
),
bng_in AS (SELECT DISTINCT easting, northing FROM considered),
{bng_wgs84},
d AS (
  SELECT c.id AS capture_id, c.latitude, c.longitude, o.lat AS fresh_latitude, o.lon AS fresh_longitude,
         2e0 * 6371008.8e0 * asin(least(sqrt(
           sin(radians(o.lat - c.latitude) / 2e0) * sin(radians(o.lat - c.latitude) / 2e0)
           + cos(radians(c.latitude)) * cos(radians(o.lat))
             * sin(radians(o.lon - c.longitude) / 2e0) * sin(radians(o.lon - c.longitude) / 2e0)), 1e0))
           AS distance_m
  FROM considered c JOIN bng_out o ON c.easting = o.easting AND c.northing = o.northing
  WHERE o.finite
)
SELECT * FROM d WHERE distance_m > 10e0
