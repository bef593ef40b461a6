-- Requests per image category; all three categories, zeros included.
WITH q AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, '"') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, '"'), '"') END AS qp
  FROM access_log WHERE line IS NOT NULL),
r AS (
  SELECT *, CASE WHEN qp[2] = '' THEN [''] WHEN rtrim(qp[2], ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(qp[2], ' '), ' ') END AS rp
  FROM q),
g AS (SELECT *, rp[2] AS tg FROM r),
c AS (SELECT CASE WHEN suffix(lower(tg), '.jpg') THEN 'jpg' WHEN suffix(lower(tg), '.gif') THEN 'gif'
            WHEN tg IS NOT NULL THEN 'other' END AS category FROM g)
SELECT k.category, count(c.category)::BIGINT AS cnt
FROM (VALUES ('jpg'), ('gif'), ('other')) AS k(category) LEFT JOIN c ON c.category = k.category
GROUP BY k.category
