-- Vocabulary token occurrences per work.
WITH v AS (
  SELECT DISTINCT lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM vocabulary),
t AS (SELECT work, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
SELECT work, word, count(*)::BIGINT AS cnt FROM t
WHERE word IN (SELECT word FROM v WHERE word <> '')
GROUP BY work, word
