-- Devices whose group reference is null or names no group.
SELECT d.id AS device_id, d.group_id,
       CASE WHEN d.group_id IS NULL THEN 'group_null' ELSE 'group_unknown' END AS reason
FROM gcp_devices d LEFT JOIN gcp_groups g ON d.group_id = g.id
WHERE g.id IS NULL
