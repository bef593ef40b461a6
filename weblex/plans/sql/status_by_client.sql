-- Requests per IPv4-shaped client and status written after the quoted request.
WITH t AS (
  SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tl
  FROM access_log WHERE line IS NOT NULL),
l AS (
  SELECT *, CASE WHEN tl = '' THEN [''] WHEN rtrim(tl, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(tl, ' '), ' ') END AS f
  FROM t),
v AS (SELECT *, f[1] AS ip FROM l
      WHERE len(f) > 3 AND regexp_full_match(f[1], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')),
s AS (SELECT ip, CASE WHEN regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3}( |$)')
                THEN regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})( |$)', 1) END AS status FROM v)
SELECT ip, status, count(*)::BIGINT AS cnt FROM s WHERE status IS NOT NULL GROUP BY ip, status
