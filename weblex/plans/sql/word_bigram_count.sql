-- Adjacent lower-cased token pairs within a line.
WITH t AS (SELECT list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS toks
           FROM corpus_lines WHERE line IS NOT NULL),
p AS (SELECT toks[i] AS first, toks[i + 1] AS second
      FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM t WHERE len(toks) >= 2))
SELECT first, second, count(*)::BIGINT AS cnt FROM p GROUP BY first, second
