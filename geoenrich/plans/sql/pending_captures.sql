-- Capture rows still lacking a position.
SELECT id, device_id, easting, northing, latitude, longitude
FROM gcp_captures WHERE latitude IS NULL OR longitude IS NULL
