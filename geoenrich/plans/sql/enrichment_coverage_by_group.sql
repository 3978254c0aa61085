-- Per group: captures, positioned, pending, and distinct pending coordinates (nulls as values).
WITH c AS (
  SELECT d.group_id, x.easting, x.northing, (x.latitude IS NULL OR x.longitude IS NULL) AS pending
  FROM gcp_captures x JOIN gcp_devices d ON x.device_id = d.id
)
SELECT g.id AS group_id,
       (SELECT count(*) FROM c WHERE c.group_id = g.id)::BIGINT AS captures,
       coalesce((SELECT count_if(NOT pending) FROM c WHERE c.group_id = g.id), 0)::BIGINT AS positioned,
       coalesce((SELECT count_if(pending) FROM c WHERE c.group_id = g.id), 0)::BIGINT AS pending,
       (SELECT count(*) FROM (SELECT DISTINCT easting, northing FROM c WHERE c.group_id = g.id AND pending))::BIGINT
         AS pending_coordinates
FROM gcp_groups g
