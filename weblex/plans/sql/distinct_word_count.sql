-- Token occurrences, distinct case-sensitive tokens and non-null lines.
WITH t AS (SELECT regexp_extract_all(line, '[A-Za-z0-9_]+') AS toks
           FROM corpus_lines WHERE line IS NOT NULL)
SELECT coalesce(sum(len(toks)), 0)::BIGINT AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(toks) AS w FROM t))::BIGINT AS words,
       count(*)::BIGINT AS lines
FROM t
