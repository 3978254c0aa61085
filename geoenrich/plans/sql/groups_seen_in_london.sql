-- Groups with a stored capture position inside London, and how many captures fell inside.
SELECT g.id AS group_id, count(*)::BIGINT AS inside_captures
FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id JOIN gcp_groups g ON d.group_id = g.id
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  AND c.latitude BETWEEN 51.2868e0 AND 51.6919e0 AND c.longitude BETWEEN -0.5104e0 AND 0.3340e0
GROUP BY g.id
