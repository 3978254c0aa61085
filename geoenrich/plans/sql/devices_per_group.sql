-- Devices per group reference, null included.
SELECT group_id, count(*)::BIGINT AS devices FROM gcp_devices GROUP BY group_id
