-- Captures per group reference of their device, null included; unknown devices drop out.
SELECT d.group_id, count(*)::BIGINT AS captures
FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id
GROUP BY d.group_id
