-- Each capture with a known device, and that device's group reference.
SELECT c.id AS capture_id, c.device_id, d.group_id, c.easting, c.northing, c.latitude, c.longitude
FROM gcp_captures c JOIN gcp_devices d ON c.device_id = d.id
