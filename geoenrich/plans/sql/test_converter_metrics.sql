-- Run counts of enrichment with the arithmetic converter.
WITH pk AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
j AS (
  SELECT easting, northing,
         coalesce(easting IS NOT NULL AND northing IS NOT NULL AND (easting + northing) % 11 <> 0, false) AS ok
  FROM pk
)
SELECT count_if(ok)::BIGINT AS coords_processed,
       (SELECT count(*) FROM gcp_captures c JOIN j ON c.easting = j.easting AND c.northing = j.northing
        WHERE j.ok)::BIGINT AS captures_updated,
       count_if(NOT ok)::BIGINT AS coords_failed
FROM j
