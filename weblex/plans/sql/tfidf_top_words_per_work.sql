-- Per work, lower-cased words ranked by tf * ln(N / df), ranks 1-10 with ties.
WITH t AS (
  SELECT work, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word
  FROM corpus_lines WHERE line IS NOT NULL),
tf AS (SELECT work, word, count(*) AS cnt FROM t GROUP BY work, word),
wt AS (SELECT work, sum(cnt) AS total FROM tf GROUP BY work),
df AS (SELECT word, count(*) AS works FROM tf GROUP BY word),
n AS (SELECT count(*) AS works FROM wt),
sc AS (SELECT tf.work, tf.word, (tf.cnt / wt.total) * ln(n.works / df.works) AS score
       FROM tf JOIN wt USING (work) JOIN df USING (word), n),
r AS (SELECT work, word, score, (rank() OVER (PARTITION BY work ORDER BY score DESC))::INTEGER AS rnk FROM sc)
SELECT work, word, score, rnk FROM r WHERE rnk <= 10
