-- Counts of one enrichment run: coordinates converted, rows updated, coordinates failed.
WITH bng_in AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
{bng_wgs84}
SELECT count_if(finite)::BIGINT AS coords_processed,
       (SELECT count(*) FROM gcp_captures c JOIN bng_out o ON c.easting = o.easting AND c.northing = o.northing
        WHERE o.finite)::BIGINT AS captures_updated,
       count_if(NOT finite)::BIGINT AS coords_failed
FROM bng_out
