-- Every distinct grid coordinate of the capture table, converted to WGS84.
WITH bng_in AS (
  SELECT DISTINCT easting, northing FROM gcp_captures WHERE easting IS NOT NULL AND northing IS NOT NULL
),
{bng_wgs84}
SELECT easting, northing, lat AS latitude, lon AS longitude, finite FROM bng_out
