-- Rows still lacking a position, and whether a strict run may go on.
SELECT count_if(latitude IS NULL OR longitude IS NULL)::BIGINT AS pending_rows,
       count_if(latitude IS NULL OR longitude IS NULL) = 0 AS strict_ok
FROM gcp_captures
