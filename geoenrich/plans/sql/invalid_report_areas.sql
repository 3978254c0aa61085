-- Report areas that cannot be used as boxes, with the first rule they break.
SELECT * FROM (
  SELECT area_id, name,
         CASE WHEN north IS NULL OR south IS NULL OR west IS NULL OR east IS NULL THEN 'null bound'
              WHEN NOT (isfinite(north) AND isfinite(south) AND isfinite(west) AND isfinite(east)) THEN 'nan bound'
              WHEN north <= south THEN 'north not above south'
              WHEN east <= west THEN 'east not above west' END AS reason
  FROM report_areas
) WHERE reason IS NOT NULL
