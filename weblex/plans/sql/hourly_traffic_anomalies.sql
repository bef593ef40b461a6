-- Hours whose requests are far from the median of the same hour in the 8 weeks before and after.
WITH d AS (SELECT DISTINCT line_id, line FROM access_log WHERE line IS NOT NULL),
l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM d),
s AS (
  SELECT CASE WHEN regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(f[4], 5, 3))
                  AND regexp_full_match(f[5], '[+-][0-9]{4}\]')
             THEN try_strptime(substr(f[4], 2, 20), '%d/%b/%Y:%H:%M:%S')
                  - to_seconds((CASE WHEN substr(f[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(f[5], 2, 2) AS INTEGER) * 3600
                                  + CAST(substr(f[5], 4, 2) AS INTEGER) * 60))
             END AS instant
  FROM l WHERE len(f) >= 5),
c AS (SELECT date_trunc('hour', instant) AS hour_start, count(*)::BIGINT AS cnt FROM s WHERE instant IS NOT NULL GROUP BY 1),
h AS (
  SELECT span.hour_start, coalesce(c.cnt, 0) AS cnt
  FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c) span
  LEFT JOIN c USING (hour_start)),
around AS (
  SELECT h.hour_start, h.cnt, list(o.cnt) AS cnts, median(o.cnt)::DOUBLE AS expected
  FROM h JOIN (SELECT unnest(range(-8, 9)) AS week) w ON week <> 0
  JOIN h o ON o.hour_start = h.hour_start + to_hours(168 * week)
  GROUP BY h.hour_start, h.cnt),
spread AS (
  SELECT hour_start, cnt, expected, list_median(list_transform(cnts, lambda x: abs(x - expected)))::DOUBLE AS spread FROM around)
SELECT hour_start, cnt, expected, spread FROM spread WHERE abs(cnt - expected) > 5 * greatest(spread, 1)
