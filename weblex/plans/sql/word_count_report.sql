-- Case-sensitive token frequencies; a token is a run of [A-Za-z0-9_].
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word
