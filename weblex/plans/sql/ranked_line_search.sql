-- The ten best lines for each vocabulary entry of several tokens, by BM25 (k1 1.2, b 0.75).
WITH q AS (
  SELECT DISTINCT array_to_string(t, ' ') AS query, list_distinct(t) AS ws
  FROM (SELECT list_transform(regexp_extract_all(entry, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS t FROM vocabulary)
  WHERE len(t) >= 2),
l AS (
  SELECT line_id, line, list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS t
  FROM corpus_lines WHERE line IS NOT NULL),
k AS (SELECT line_id, line, t, len(t) AS n FROM l WHERE len(t) > 0),
s AS (SELECT count(*) AS n, avg(n) AS mean FROM k),
w AS (SELECT DISTINCT query, unnest(ws) AS word FROM q),
p AS (SELECT line_id, n AS len, word, count(*) AS tf FROM (SELECT line_id, n, unnest(t) AS word FROM k)
      WHERE word IN (SELECT word FROM w) GROUP BY ALL),
f AS (SELECT word, count(*) AS df FROM p GROUP BY word),
r AS (
  SELECT query, line_id, round(sum(ln(1 + (s.n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean)), 9) AS score
  FROM p JOIN f USING (word) JOIN w USING (word), s GROUP BY query, line_id),
o AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, line_id) AS rnk FROM r)
SELECT query, rnk::INTEGER AS rnk, line_id, line, score FROM o JOIN k USING (line_id) WHERE rnk <= 10
