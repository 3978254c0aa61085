-- Groups without captures (which includes groups without devices).
SELECT * FROM (
  SELECT g.id AS group_id, g.name,
         (SELECT count(*) FROM gcp_devices d WHERE d.group_id = g.id)::BIGINT AS devices,
         (SELECT count(*) FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id
          WHERE d.group_id = g.id)::BIGINT AS captures
  FROM gcp_groups g
) WHERE captures = 0
