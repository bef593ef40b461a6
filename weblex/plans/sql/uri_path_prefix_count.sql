-- Parsed requests per first URI path segment ('' when the URI does not start with '/').
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL)
SELECT regexp_extract(f[7], '^/[^/?#]*', 0) AS prefix, count(*)::BIGINT AS cnt
FROM l WHERE len(f) >= 7
GROUP BY regexp_extract(f[7], '^/[^/?#]*', 0)
