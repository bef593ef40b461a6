-- Requests per status written after the quoted request.
WITH s AS (SELECT CASE WHEN regexp_matches(line, '^[^"]*"[^"]*" [0-9]{3}( |$)')
                THEN regexp_extract(line, '^[^"]*"[^"]*" ([0-9]{3})( |$)', 1) END AS status FROM access_log WHERE line IS NOT NULL)
SELECT status, count(*)::BIGINT AS cnt FROM s WHERE status IS NOT NULL GROUP BY status
