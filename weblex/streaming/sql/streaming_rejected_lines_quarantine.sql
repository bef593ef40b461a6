-- Rows with a null line or under seven fields, replays included.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log)
SELECT line_id, file_name, line_no, line FROM l WHERE line IS NULL OR len(f) < 7
