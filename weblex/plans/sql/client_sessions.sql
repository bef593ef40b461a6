-- Sessions per client field: timed requests (replays once) split at gaps over 30 minutes.
WITH d AS (SELECT DISTINCT line_id, line FROM access_log WHERE line IS NOT NULL),
l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM d),
s AS (
  SELECT f[1] AS ip,
         CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(f[4], 5, 3))
                  AND regexp_full_match(f[5], '[+-][0-9]{4}\]')
             THEN try_strptime(substr(f[4], 2, 20), '%d/%b/%Y:%H:%M:%S')
                  - to_seconds((CASE WHEN substr(f[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(f[5], 2, 2) AS INTEGER) * 3600
                                  + CAST(substr(f[5], 4, 2) AS INTEGER) * 60))
             END AS instant
  FROM l WHERE len(f) >= 5),
t AS (SELECT ip, instant, lag(instant) OVER (PARTITION BY ip ORDER BY instant) AS prev
      FROM s WHERE instant IS NOT NULL),
g AS (SELECT ip, instant,
             max(CASE WHEN prev IS NULL OR epoch_us(instant) - epoch_us(prev) > 1800000000::BIGINT
                      THEN instant END)
               OVER (PARTITION BY ip ORDER BY instant
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
      FROM t)
SELECT ip, session_start, max(instant) AS session_end, count(*)::BIGINT AS requests,
       ((epoch_us(max(instant)) - epoch_us(session_start)) // 1000000)::BIGINT AS duration_s
FROM g GROUP BY ip, session_start
