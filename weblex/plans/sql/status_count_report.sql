-- Lines whose status token equals 200: one row, or none.
WITH p AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
         END AS pieces
  FROM access_log WHERE line IS NOT NULL)
SELECT pieces[len(pieces) - 1] AS status, count(*)::BIGINT AS cnt
FROM p WHERE len(pieces) >= 2 AND pieces[len(pieces) - 1] = '200'
GROUP BY pieces[len(pieces) - 1]
