-- Normalized vocabulary entries equal to no lower-cased corpus token.
WITH v AS (
  SELECT DISTINCT lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM vocabulary),
t AS (SELECT DISTINCT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
SELECT word FROM v WHERE word <> '' AND word NOT IN (SELECT word FROM t)
