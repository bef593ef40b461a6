-- Request table cut by position from rows with at least seven fields.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
p AS (
  SELECT line_id, f[1] AS ip,
         CASE WHEN length(f[4]) > 2 THEN substr(f[4], 2) ELSE '' END AS reqTime,
         CASE WHEN length(f[6]) > 2 THEN substr(f[6], 2) ELSE '' END AS reqMethod,
         f[7] AS reqURI
  FROM l WHERE len(f) >= 7)
SELECT line_id, ip, reqTime, reqMethod, reqURI FROM p
