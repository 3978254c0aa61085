-- One row per capture and problem found in its coordinate or stored position.
SELECT id AS capture_id, 'coordinate_null' AS issue FROM gcp_captures WHERE easting IS NULL OR northing IS NULL
UNION ALL
SELECT id, 'off_grid' FROM gcp_captures
WHERE easting IS NOT NULL AND northing IS NOT NULL
  AND (easting NOT BETWEEN 0 AND 700000 OR northing NOT BETWEEN 0 AND 1300000)
UNION ALL
SELECT id, 'position_partial' FROM gcp_captures WHERE (latitude IS NULL) <> (longitude IS NULL)
UNION ALL
SELECT id, 'position_off_area' FROM gcp_captures
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN 49.75e0 AND 61.01e0 OR longitude NOT BETWEEN -9.01e0 AND 2.01e0)
