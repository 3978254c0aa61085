-- For every valid area: stored positions inside it, their distinct devices and groups.
WITH areas AS (
  SELECT * FROM report_areas
  WHERE north IS NOT NULL AND south IS NOT NULL AND west IS NOT NULL AND east IS NOT NULL
    AND isfinite(north) AND isfinite(south) AND isfinite(west) AND isfinite(east)
    AND north > south AND east > west
),
hits AS (
  SELECT a.area_id, c.device_id, g.id AS group_id
  FROM areas a
  JOIN gcp_captures c ON c.latitude BETWEEN a.south AND a.north AND c.longitude BETWEEN a.west AND a.east
  LEFT JOIN gcp_devices d ON c.device_id = d.id
  LEFT JOIN gcp_groups g ON d.group_id = g.id
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT a.area_id, a.name,
       (SELECT count(*) FROM hits h WHERE h.area_id = a.area_id)::BIGINT AS captures,
       (SELECT count(DISTINCT h.device_id) FROM hits h WHERE h.area_id = a.area_id)::BIGINT AS devices,
       (SELECT count(DISTINCT h.group_id) FROM hits h WHERE h.area_id = a.area_id)::BIGINT AS groups
FROM areas a
