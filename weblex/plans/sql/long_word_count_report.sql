-- Lower-cased frequencies of tokens of four or more characters.
SELECT lower(word) AS word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE length(word) >= 4
GROUP BY lower(word)
