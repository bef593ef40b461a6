-- Per UTC hour of request instant: requests and summed numeric byte fields, replays once.
WITH d AS (SELECT DISTINCT line_id, line FROM access_log WHERE line IS NOT NULL),
l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM d),
s AS (
  SELECT line,
         CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(f[4], 5, 3))
                  AND regexp_full_match(f[5], '[+-][0-9]{4}\]')
             THEN try_strptime(substr(f[4], 2, 20), '%d/%b/%Y:%H:%M:%S')
                  - to_seconds((CASE WHEN substr(f[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(f[5], 2, 2) AS INTEGER) * 3600
                                  + CAST(substr(f[5], 4, 2) AS INTEGER) * 60))
             END AS instant,
         CASE WHEN regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3}( |$)')
                   AND regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3} ')
              THEN regexp_extract(line, '^[^"]*"[^"]*" [0-9]{3} ([^ ]*)', 1) END AS b
  FROM l WHERE len(f) >= 5)
SELECT date_trunc('hour', instant) AS hour_start, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS DECIMAL(28,0)) END), 0)::DECIMAL(38,0) AS bytes
FROM s WHERE instant IS NOT NULL GROUP BY date_trunc('hour', instant)
