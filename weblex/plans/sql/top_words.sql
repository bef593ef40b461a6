-- Words whose competition rank by count is at most 100.
WITH c AS (
  SELECT word, count(*)::BIGINT AS cnt
  FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
        FROM corpus_lines WHERE line IS NOT NULL)
  GROUP BY word),
r AS (SELECT word, cnt, (rank() OVER (ORDER BY cnt DESC))::INTEGER AS rnk FROM c)
SELECT word, cnt, rnk FROM r WHERE rnk <= 100
