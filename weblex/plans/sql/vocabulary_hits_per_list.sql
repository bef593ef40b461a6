-- Per list: distinct entries, entries matched by a token, token hits.
WITH v AS (
  SELECT DISTINCT list_name,
         lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM vocabulary),
t AS (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
      FROM corpus_lines WHERE line IS NOT NULL),
c AS (SELECT word, count(*) AS cnt FROM t GROUP BY word)
SELECT v.list_name, count(*)::BIGINT AS entries, count(c.word)::BIGINT AS matched,
       coalesce(sum(c.cnt), 0)::BIGINT AS hits
FROM v LEFT JOIN c ON v.word = c.word
WHERE v.word <> ''
GROUP BY v.list_name
