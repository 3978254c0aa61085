-- Captures whose stored position lies inside the London box, edges included.
SELECT id, device_id, easting, northing, latitude, longitude
FROM gcp_captures
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN 51.2868e0 AND 51.6919e0 AND longitude BETWEEN -0.5104e0 AND 0.3340e0
