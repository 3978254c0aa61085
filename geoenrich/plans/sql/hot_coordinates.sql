-- The twenty coordinates with the most captures.
WITH per_key AS (
  SELECT easting, northing, count(*)::BIGINT AS captures, count(DISTINCT device_id)::BIGINT AS devices,
         count_if(latitude IS NULL OR longitude IS NULL)::BIGINT AS pending
  FROM gcp_captures WHERE easting IS NOT NULL AND northing IS NOT NULL
  GROUP BY easting, northing
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY captures DESC, easting, northing))::INTEGER AS rank,
         easting, northing, captures, devices, pending
  FROM per_key
) WHERE rank <= 20
