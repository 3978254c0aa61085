-- Distinct coordinates of pending rows (a null part is a value) with their pending row counts.
SELECT easting, northing, count(*)::BIGINT AS pending_rows
FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL
GROUP BY easting, northing
