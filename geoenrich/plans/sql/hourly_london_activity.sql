-- Per UTC hour of reading: new feed captures inside London (fresh conversion), their devices and groups.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS rn FROM capture_uploads
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
bng_in AS (SELECT DISTINCT easting, northing FROM firsts),
{bng_wgs84},
inside AS (
  SELECT f.capture_id, f.device_id, g.id AS group_id,
         to_timestamp((epoch_us(f.captured_at) // 3600000000) * 3600) AS window_start
  FROM firsts f
  JOIN bng_out o ON f.easting = o.easting AND f.northing = o.northing
  LEFT JOIN gcp_devices d ON f.device_id = d.id
  LEFT JOIN gcp_groups g ON d.group_id = g.id
  WHERE o.finite AND o.lat BETWEEN 51.2868e0 AND 51.6919e0 AND o.lon BETWEEN -0.5104e0 AND 0.3340e0
)
SELECT window_start, count(*)::BIGINT AS captures, count(DISTINCT device_id)::BIGINT AS devices,
       count(DISTINCT group_id)::BIGINT AS groups
FROM inside GROUP BY window_start
