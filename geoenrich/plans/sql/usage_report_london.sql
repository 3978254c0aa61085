-- Groups with a capture inside London. Their devices and captures count wherever they are.
SELECT g.id AS group_id, g.name AS group_name, count(DISTINCT d.id) AS devices, count(c.id) AS captures
FROM gcp_groups g JOIN gcp_devices d ON d.group_id = g.id LEFT JOIN gcp_captures c ON c.device_id = d.id
GROUP BY ALL
HAVING bool_or(c.latitude BETWEEN 51.2868e0 AND 51.6919e0 AND c.longitude BETWEEN -0.5104e0 AND 0.3340e0)
ORDER BY group_name COLLATE "binary", group_id
