-- Case-sensitive token frequencies per work.
SELECT work, word, count(*)::BIGINT AS cnt
FROM (SELECT work, unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY work, word
