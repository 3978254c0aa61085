-- Groups in the London report before or after every capture is converted afresh.
WITH bng_in AS (SELECT DISTINCT easting, northing FROM gcp_captures),
{bng_wgs84},
fresh AS (SELECT easting, northing, lat, lon FROM bng_out WHERE finite),
wanted AS (SELECT DISTINCT easting, northing, true AS pending FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL),
positions AS (
  SELECT c.device_id,
         CASE WHEN w.pending AND f.lat IS NOT NULL THEN f.lat ELSE c.latitude END AS lat0,
         CASE WHEN w.pending AND f.lat IS NOT NULL THEN f.lon ELSE c.longitude END AS lon0,
         CASE WHEN f.lat IS NOT NULL THEN f.lat ELSE c.latitude END AS lat1,
         CASE WHEN f.lat IS NOT NULL THEN f.lon ELSE c.longitude END AS lon1
  FROM gcp_captures c
  LEFT JOIN fresh f ON f.easting = c.easting AND f.northing = c.northing
  LEFT JOIN wanted w ON w.easting = c.easting AND w.northing = c.northing
),
per_group AS (
  SELECT g.id AS group_id, g.name AS group_name,
         count(*) FILTER (lat0 BETWEEN 51.2868 AND 51.6919 AND lon0 BETWEEN -0.5104 AND 0.3340) AS inside_before,
         count(*) FILTER (lat1 BETWEEN 51.2868 AND 51.6919 AND lon1 BETWEEN -0.5104 AND 0.3340) AS inside_after,
         count(*) FILTER (abs(lat1 - lat0) > 1e-9 OR abs(lon1 - lon0) > 1e-9
                          OR (lat0 IS NULL) <> (lat1 IS NULL) OR (lon0 IS NULL) <> (lon1 IS NULL)) AS repositioned
  FROM positions p JOIN gcp_devices d ON d.id = p.device_id JOIN gcp_groups g ON g.id = d.group_id
  GROUP BY g.id, g.name
)
SELECT *, CASE WHEN inside_before = 0 THEN 'enters' WHEN inside_after = 0 THEN 'leaves' ELSE 'stays' END AS change
FROM per_group WHERE inside_before > 0 OR inside_after > 0
