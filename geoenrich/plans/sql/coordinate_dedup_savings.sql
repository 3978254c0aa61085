-- Pending rows against distinct pending coordinates.
WITH p AS (
  SELECT easting, northing FROM gcp_captures
  WHERE (latitude IS NULL OR longitude IS NULL) AND easting IS NOT NULL AND northing IS NOT NULL
),
t AS (SELECT count(*)::BIGINT AS r, (SELECT count(*) FROM (SELECT DISTINCT easting, northing FROM p))::BIGINT AS k FROM p)
SELECT r AS pending_rows, k AS pending_coordinates, (r - k)::BIGINT AS saved_conversions,
       CASE WHEN r > 0 THEN k::DOUBLE / r END AS coordinate_ratio
FROM t
