-- Per first URI path segment: requests with a valid status, 4xx/5xx errors, their share.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
p AS (
  SELECT regexp_extract(f[7], '^/[^/?#]*', 0) AS prefix,
         regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})( |$)', 1) AS status
  FROM l WHERE len(f) >= 7)
SELECT prefix, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status[1] IN ('4', '5'))::BIGINT AS errors,
       count(*) FILTER (WHERE status[1] IN ('4', '5')) / count(*) AS error_share
FROM p WHERE status <> '' GROUP BY prefix
