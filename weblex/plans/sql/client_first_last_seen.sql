-- Per client field: first and last request instant (UTC) and timed requests.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
s AS (
  SELECT *, CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(f[4], 5, 3))
                  AND regexp_full_match(f[5], '[+-][0-9]{4}\]')
             THEN try_strptime(substr(f[4], 2, 20), '%d/%b/%Y:%H:%M:%S')
                  - to_seconds((CASE WHEN substr(f[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(f[5], 2, 2) AS INTEGER) * 3600
                                  + CAST(substr(f[5], 4, 2) AS INTEGER) * 60))
             END AS instant
  FROM l WHERE len(f) >= 5)
SELECT f[1] AS ip, min(instant) AS first_seen, max(instant) AS last_seen, count(*)::BIGINT AS requests
FROM s WHERE instant IS NOT NULL GROUP BY f[1]
