-- Counts of enrichment run again on the output of a first run.
WITH bng_in AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
{bng_wgs84},
ok AS (SELECT easting, northing, lat, lon FROM bng_out WHERE finite),
enriched AS (
  SELECT c.easting, c.northing,
         CASE WHEN ok.easting IS NOT NULL THEN ok.lat ELSE c.latitude END AS latitude,
         CASE WHEN ok.easting IS NOT NULL THEN ok.lon ELSE c.longitude END AS longitude
  FROM gcp_captures c LEFT JOIN ok ON c.easting = ok.easting AND c.northing = ok.northing
),
again AS (
  SELECT DISTINCT e.easting, e.northing FROM enriched e WHERE e.latitude IS NULL OR e.longitude IS NULL
),
judged AS (
  SELECT a.easting, a.northing, o.finite FROM again a
  JOIN bng_out o ON o.easting IS NOT DISTINCT FROM a.easting AND o.northing IS NOT DISTINCT FROM a.northing
)
SELECT count_if(finite)::BIGINT AS coords_processed,
       (SELECT count(*) FROM enriched e JOIN judged j ON e.easting = j.easting AND e.northing = j.northing
        WHERE j.finite)::BIGINT AS captures_updated,
       count_if(NOT finite)::BIGINT AS coords_failed
FROM judged
