-- Pending coordinates that enrichment sets aside, with the reason and their pending rows.
WITH bng_in AS (
  SELECT easting, northing, count(*) AS pending_rows FROM gcp_captures
  WHERE latitude IS NULL OR longitude IS NULL GROUP BY easting, northing
),
{bng_wgs84}
SELECT i.easting, i.northing,
       CASE WHEN i.easting IS NULL OR i.northing IS NULL THEN 'null coordinate' ELSE 'not finite' END AS reason,
       i.pending_rows::BIGINT AS pending_rows
FROM bng_in i JOIN bng_out o ON o.easting IS NOT DISTINCT FROM i.easting AND o.northing IS NOT DISTINCT FROM i.northing
WHERE NOT o.finite
