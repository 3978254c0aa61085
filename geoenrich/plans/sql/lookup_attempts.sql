-- How each of three attempts of a lookup run went, and its total backoff.
WITH keys AS (
  SELECT DISTINCT easting, northing FROM gcp_captures
  WHERE (latitude IS NULL OR longitude IS NULL) AND easting IS NOT NULL AND northing IS NOT NULL
),
answers AS (
  SELECT easting, northing, attempt, arg_min(http_status, response_id) AS http_status, arg_min(body, response_id) AS body
  FROM lookup_responses GROUP BY ALL
),
tries AS (
  SELECT k.easting, k.northing, n.attempt, a.http_status,
         CASE WHEN json_valid(a.body) THEN a.body END AS doc
  FROM keys k CROSS JOIN (VALUES (1), (2), (3)) n(attempt)
  LEFT JOIN answers a ON a.easting = k.easting AND a.northing = k.northing AND a.attempt = n.attempt
),
endings AS (
  SELECT easting, northing, attempt,
         CASE WHEN http_status IS NULL THEN 'timed_out'
              WHEN http_status >= 400 THEN 'http_errors'
              WHEN coalesce(json_type(doc), '') <> 'OBJECT' THEN 'unreadable'
              WHEN json_extract_string(doc, '$.status') = 'ok'
                   AND isfinite(TRY_CAST(json_extract_string(doc, '$.latitude') AS DOUBLE))
                   AND isfinite(TRY_CAST(json_extract_string(doc, '$.longitude') AS DOUBLE)) THEN 'succeeded'
              ELSE 'refused' END AS ending
  FROM tries
),
asked AS (
  SELECT *, coalesce(bool_or(ending = 'succeeded') OVER (
    PARTITION BY easting, northing ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS over
  FROM endings
)
SELECT n.attempt::INTEGER AS attempt, count(a.ending) AS requests,
       count(*) FILTER (a.ending = 'succeeded') AS succeeded, count(*) FILTER (a.ending = 'timed_out') AS timed_out,
       count(*) FILTER (a.ending = 'http_errors') AS http_errors, count(*) FILTER (a.ending = 'unreadable') AS unreadable,
       count(*) FILTER (a.ending = 'refused') AS refused, count(a.ending) * (n.attempt - 1) AS wait_seconds
FROM (VALUES (1), (2), (3)) n(attempt) LEFT JOIN asked a ON a.attempt = n.attempt AND NOT a.over
GROUP BY n.attempt
