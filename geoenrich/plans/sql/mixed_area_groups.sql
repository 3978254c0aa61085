-- Groups with positioned captures both inside and outside London.
WITH positioned AS (
  SELECT g.id AS group_id,
         (c.latitude BETWEEN 51.2868e0 AND 51.6919e0 AND c.longitude BETWEEN -0.5104e0 AND 0.3340e0) AS inside
  FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id JOIN gcp_groups g ON d.group_id = g.id
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT group_id, count_if(inside)::BIGINT AS inside_captures, count_if(NOT inside)::BIGINT AS outside_captures
FROM positioned GROUP BY group_id
HAVING count_if(inside) > 0 AND count_if(NOT inside) > 0
