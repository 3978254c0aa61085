-- Names held by two or more group ids.
SELECT name, count(*)::BIGINT AS groups, min(id) AS first_group_id
FROM gcp_groups GROUP BY name HAVING count(*) >= 2
