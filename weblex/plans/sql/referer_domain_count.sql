-- Requests per lower-cased referring host (second quoted part of the line).
WITH q AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, '"') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '"'), '"') END AS qp
  FROM access_log WHERE line IS NOT NULL),
d AS (SELECT lower(regexp_extract(qp[4], '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)', 1)) AS domain
      FROM q WHERE len(qp) >= 4)
SELECT domain, count(*)::BIGINT AS cnt FROM d WHERE domain <> '' GROUP BY domain
