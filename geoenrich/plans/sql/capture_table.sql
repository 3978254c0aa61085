-- The capture table in its declared schema.
SELECT id, device_id, easting, northing, latitude, longitude FROM gcp_captures
