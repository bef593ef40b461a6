-- Documents one load run adds to ACCESS_LOG: one per accepted row, replays included.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
p AS (
  SELECT line_id, f[1] AS ip,
         CASE WHEN length(f[4]) > 2 THEN substr(f[4], 2) ELSE '' END AS reqTime,
         CASE WHEN length(f[6]) > 2 THEN substr(f[6], 2) ELSE '' END AS reqMethod,
         f[7] AS reqURI,
         list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
           (CASE WHEN f[4] = '' THEN [''] WHEN rtrim(f[4], '/') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(f[4], '/'), '/') END)[2])::INTEGER AS month
  FROM l WHERE len(f) >= 7)
SELECT 'ACCESS_LOG' AS collection, ip, reqTime, reqMethod, reqURI FROM p
