-- Two enrichment runs sharing a conversion cache: first the stored captures, then that result
-- together with the feed's new captures. Per run: distinct pending coordinates (a null part is a
-- value of its own), successes the cache served (the first run's successes), successes converted
-- afresh, and failures.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
),
fresh AS (
  SELECT easting, northing FROM ranked r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM gcp_captures c WHERE c.id = r.capture_id)
),
bng_in AS (
  SELECT DISTINCT easting, northing FROM (
    SELECT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL
    UNION ALL
    SELECT easting, northing FROM fresh)
),
{bng_wgs84},
p1 AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
j1 AS (
  SELECT p.easting, p.northing, o.finite FROM p1 p
  JOIN bng_out o ON o.easting IS NOT DISTINCT FROM p.easting AND o.northing IS NOT DISTINCT FROM p.northing
),
ok1 AS (SELECT easting, northing FROM j1 WHERE finite),
p2 AS (
  SELECT DISTINCT easting, northing FROM (
    SELECT c.easting, c.northing FROM gcp_captures c
    WHERE (c.latitude IS NULL OR c.longitude IS NULL)
      AND NOT EXISTS (SELECT 1 FROM ok1 WHERE ok1.easting = c.easting AND ok1.northing = c.northing)
    UNION ALL
    SELECT easting, northing FROM fresh)
),
j2 AS (
  SELECT p.easting, p.northing, o.finite,
         EXISTS (SELECT 1 FROM ok1 WHERE ok1.easting = p.easting AND ok1.northing = p.northing) AS cached
  FROM p2 p
  JOIN bng_out o ON o.easting IS NOT DISTINCT FROM p.easting AND o.northing IS NOT DISTINCT FROM p.northing
)
SELECT 1 AS run, count(*)::BIGINT AS pending_coordinates, 0::BIGINT AS from_cache,
       count_if(finite)::BIGINT AS converted, count_if(NOT finite)::BIGINT AS failed
FROM j1
UNION ALL
SELECT 2, count(*)::BIGINT, count_if(cached)::BIGINT, count_if(finite AND NOT cached)::BIGINT,
       count_if(NOT finite)::BIGINT
FROM j2
