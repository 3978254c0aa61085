-- The London report when every pending coordinate that converts has its new position.
WITH bng_in AS (SELECT DISTINCT easting, northing FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
{bng_wgs84},
positioned AS (
  SELECT old.id, old.device_id, coalesce(new.lat, old.latitude) AS latitude, coalesce(new.lon, old.longitude) AS longitude
  FROM gcp_captures old LEFT JOIN bng_out new ON new.finite AND (new.easting, new.northing) = (old.easting, old.northing)
)
SELECT g.id AS group_id, g.name AS group_name, count(DISTINCT d.id) AS devices, count(c.id) AS captures
FROM gcp_groups g JOIN gcp_devices d ON d.group_id = g.id LEFT JOIN positioned c ON c.device_id = d.id
GROUP BY ALL
HAVING bool_or(c.latitude BETWEEN 51.2868e0 AND 51.6919e0 AND c.longitude BETWEEN -0.5104e0 AND 0.3340e0)
ORDER BY group_name COLLATE "binary", group_id
