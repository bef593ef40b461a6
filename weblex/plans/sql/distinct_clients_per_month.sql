-- Distinct clients and requests per month of year.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
d AS (
  SELECT *, CASE WHEN f[4] = '' THEN [''] WHEN rtrim(f[4], '/') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(f[4], '/'), '/') END AS dp
  FROM l WHERE len(f) >= 4),
b AS (
  SELECT *, f[1] AS ip,
         list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], dp[2])::INTEGER AS month,
         CASE WHEN length(dp[3]) >= 7 AND substr(dp[3], 6, 2) IN ('00', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20', '21', '22', '23')
              THEN substr(dp[3], 6, 2)::INTEGER END AS hour
  FROM d)
SELECT month, count(DISTINCT ip)::BIGINT AS clients, count(*)::BIGINT AS requests
FROM b WHERE month IS NOT NULL GROUP BY month
