-- The capture table enriched from the recorded service answers (first good of three attempts).
WITH keys AS (
  SELECT DISTINCT easting, northing FROM gcp_captures
  WHERE (latitude IS NULL OR longitude IS NULL) AND easting IS NOT NULL AND northing IS NOT NULL
),
answers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY easting, northing, attempt ORDER BY response_id) AS rn
    FROM lookup_responses WHERE attempt BETWEEN 1 AND 3
  ) WHERE rn = 1
),
parsed AS (
  SELECT easting, northing, attempt,
         http_status < 400 AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND json_type(body, '$.status') = 'VARCHAR' AND json_extract_string(body, '$.status') = 'ok' AS good,
         CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(body, '$.latitude') AS DOUBLE) END AS lat,
         CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(body, '$.longitude') AS DOUBLE) END AS lon
  FROM answers WHERE json_valid(body)
),
won AS (
  SELECT easting, northing, arg_min(lat, attempt) AS lat, arg_min(lon, attempt) AS lon FROM parsed
  WHERE good AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  GROUP BY easting, northing
),
ok AS (SELECT w.* FROM won w JOIN keys k ON k.easting = w.easting AND k.northing = w.northing)
SELECT c.id, c.device_id, c.easting, c.northing,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lat ELSE c.latitude END AS latitude,
       CASE WHEN ok.easting IS NOT NULL THEN ok.lon ELSE c.longitude END AS longitude
FROM gcp_captures c LEFT JOIN ok ON c.easting = ok.easting AND c.northing = ok.northing
