-- Per lower-cased token: works holding it and total occurrences.
SELECT word, count(DISTINCT work)::BIGINT AS works, count(*)::BIGINT AS cnt
FROM (SELECT work, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word
