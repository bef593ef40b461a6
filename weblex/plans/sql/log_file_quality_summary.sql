-- Per file: rows, distinct line ids, null and short lines, arrival range.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log)
SELECT file_name, count(*)::BIGINT AS rows, count(DISTINCT line_id)::BIGINT AS distinct_lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND len(f) < 7)::BIGINT AS short_lines,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM l GROUP BY file_name
