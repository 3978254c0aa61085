-- Per usable area, the groups with a capture inside it; totals count captures wherever they are.
SELECT a.area_id, a.name AS area_name, t.*
FROM report_areas a CROSS JOIN (
  SELECT g.id AS group_id, g.name AS group_name, count(DISTINCT d.id) AS devices, count(c.id) AS captures
  FROM gcp_groups g JOIN gcp_devices d ON d.group_id = g.id LEFT JOIN gcp_captures c ON c.device_id = d.id
  GROUP BY ALL
) t
WHERE isfinite(a.north) AND isfinite(a.west) AND a.north > a.south AND a.east > a.west AND isfinite(a.south) AND isfinite(a.east)
  AND (a.area_id, t.group_id) IN (
    SELECT b.area_id, d.group_id
    FROM gcp_captures c JOIN gcp_devices d ON d.id = c.device_id
    JOIN report_areas b ON c.latitude BETWEEN b.south AND b.north AND c.longitude BETWEEN b.west AND b.east
    WHERE d.group_id IS NOT NULL
  )
