-- Captures that reach no group, with the first broken link.
SELECT * FROM (
  SELECT c.id AS capture_id, c.device_id,
         CASE WHEN c.device_id IS NULL THEN 'device_null'
              WHEN d.id IS NULL THEN 'device_unknown'
              WHEN d.group_id IS NULL THEN 'group_null'
              WHEN g.id IS NULL THEN 'group_unknown' END AS reason
  FROM gcp_captures c
  LEFT JOIN gcp_devices d ON c.device_id = d.id
  LEFT JOIN gcp_groups g ON d.group_id = g.id
) WHERE reason IS NOT NULL
