-- Per device: all captures, positioned ones, and positioned ones inside London.
SELECT d.id AS device_id, d.group_id,
       count(c.id)::BIGINT AS captures,
       count_if(c.latitude IS NOT NULL AND c.longitude IS NOT NULL)::BIGINT AS positioned,
       count_if(c.latitude IS NOT NULL AND c.longitude IS NOT NULL
                AND c.latitude BETWEEN 51.2868e0 AND 51.6919e0
                AND c.longitude BETWEEN -0.5104e0 AND 0.3340e0)::BIGINT AS inside
FROM gcp_devices d LEFT JOIN gcp_captures c ON c.device_id = d.id
GROUP BY d.id, d.group_id
