-- Requests per local date written as '[dd/Mon/yyyy:' in field 4.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
d AS (
  SELECT CASE WHEN regexp_matches(f[4], '^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:')
                   AND list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(f[4], 5, 3))
              THEN CAST(try_strptime(substr(f[4], 2, 11), '%d/%b/%Y') AS DATE) END AS day
  FROM l WHERE len(f) >= 4)
SELECT day, count(*)::BIGINT AS cnt FROM d WHERE day IS NOT NULL GROUP BY day
