-- Groups in the London report before or after the upload feed is merged in and enriched.
WITH feed AS (
  SELECT capture_id AS id, arg_min(u, received_at) AS first FROM capture_uploads u GROUP BY capture_id
),
wanted AS (
  SELECT easting, northing, false AS later FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL
  SELECT first.easting, first.northing, true FROM feed ANTI JOIN gcp_captures USING (id)
),
bng_in AS (SELECT DISTINCT easting, northing FROM wanted),
{bng_wgs84},
fresh AS (
  SELECT easting, northing, any_value(lat) AS lat, any_value(lon) AS lon, NOT bool_and(later) AS at_once
  FROM bng_out JOIN wanted USING (easting, northing) WHERE finite GROUP BY ALL
),
positions AS (
  SELECT c.device_id, true AS stored, CASE WHEN at_once THEN lat ELSE latitude END AS lat0, CASE WHEN at_once THEN lon ELSE longitude END AS lon0,
         coalesce(lat, latitude) AS lat1, coalesce(lon, longitude) AS lon1
  FROM gcp_captures c LEFT JOIN fresh USING (easting, northing)
  UNION ALL
  SELECT first.device_id, false, NULL, NULL, lat, lon
  FROM (SELECT *, first.easting AS easting, first.northing AS northing FROM feed ANTI JOIN gcp_captures USING (id)) LEFT JOIN fresh USING (easting, northing)
),
per_group AS (
  SELECT g.id AS group_id, g.name AS group_name, count_if(stored) AS captures_before, count(*) AS captures_after,
         count_if(lat0 BETWEEN 51.2868 AND 51.6919 AND lon0 BETWEEN -0.5104 AND 0.3340) AS inside_before,
         count_if(lat1 BETWEEN 51.2868 AND 51.6919 AND lon1 BETWEEN -0.5104 AND 0.3340) AS inside_after
  FROM positions p JOIN gcp_devices d ON d.id = p.device_id JOIN gcp_groups g ON g.id = d.group_id
  GROUP BY ALL
)
SELECT group_id, group_name, captures_before::BIGINT AS captures_before, captures_after, inside_before::BIGINT AS inside_before,
       inside_after::BIGINT AS inside_after,
       CASE WHEN inside_before = 0 THEN 'enters' WHEN inside_after = 0 THEN 'leaves' ELSE 'stays' END AS change
FROM per_group WHERE inside_before > 0 OR inside_after > 0
