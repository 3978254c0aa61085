-- Captures and distinct devices per 1 km grid square inside the grid's extent.
SELECT (easting // 1000)::BIGINT AS square_e, (northing // 1000)::BIGINT AS square_n,
       count(*)::BIGINT AS captures, count(DISTINCT device_id)::BIGINT AS devices
FROM gcp_captures
WHERE easting BETWEEN 0 AND 699999 AND northing BETWEEN 0 AND 1299999
GROUP BY 1, 2
