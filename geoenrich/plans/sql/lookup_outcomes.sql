-- Each pending coordinate resolved through the recorded service answers, up to three attempts.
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
ok AS (
  SELECT easting, northing, attempt, lat, lon FROM parsed
  WHERE good AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
),
won AS (
  SELECT easting, northing, min(attempt) AS attempt, arg_min(lat, attempt) AS lat, arg_min(lon, attempt) AS lon
  FROM ok GROUP BY easting, northing
)
SELECT k.easting, k.northing, coalesce(w.attempt, 3)::INTEGER AS attempts, w.attempt IS NOT NULL AS succeeded,
       w.lat AS latitude, w.lon AS longitude
FROM keys k LEFT JOIN won w ON w.easting = k.easting AND w.northing = k.northing
