-- Per status after the quoted request: requests, summed numeric byte fields, others.
WITH s AS (
  SELECT regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})( |$)', 1) AS status,
         CASE WHEN regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3} ')
              THEN regexp_extract(line, '^[^"]*"[^"]*" [0-9]{3} ([^ ]*)', 1) END AS b
  FROM access_log WHERE line IS NOT NULL AND regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3}( |$)'))
SELECT status, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS DECIMAL(28,0)) END), 0)::DECIMAL(38,0) AS bytes,
       count(*) FILTER (WHERE b IS NULL OR NOT regexp_full_match(b, '[0-9]+'))::BIGINT AS no_bytes
FROM s GROUP BY status
