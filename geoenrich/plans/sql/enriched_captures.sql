-- The capture table after one enrichment run: rows of converted pending coordinates take the new
-- position (the new value wins), every other row is unchanged.
WITH bng_in AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
{bng_wgs84},
ok AS (SELECT easting, northing, lat, lon FROM bng_out WHERE finite)
SELECT c.id, c.device_id, c.easting, c.northing,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lat ELSE c.latitude END AS latitude,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lon ELSE c.longitude END AS longitude
FROM gcp_captures c LEFT JOIN ok ON c.easting = ok.easting AND c.northing = ok.northing
