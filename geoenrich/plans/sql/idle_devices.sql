-- Devices with no captures.
SELECT d.id AS device_id, d.group_id FROM gcp_devices d
WHERE NOT EXISTS (SELECT 1 FROM gcp_captures c WHERE c.device_id = d.id)
