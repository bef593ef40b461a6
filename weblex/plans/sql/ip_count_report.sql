-- Requests per IPv4-shaped client (trimmed line, over three fields).
WITH t AS (
  SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tl
  FROM access_log WHERE line IS NOT NULL),
l AS (
  SELECT *, CASE WHEN tl = '' THEN [''] WHEN rtrim(tl, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(tl, ' '), ' ') END AS f
  FROM t),
v AS (SELECT *, f[1] AS ip FROM l
      WHERE len(f) > 3 AND regexp_full_match(f[1], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+'))
SELECT ip, count(*)::BIGINT AS cnt FROM v GROUP BY ip
