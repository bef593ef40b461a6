-- Per collection: documents, undecodable ones, distinct decoded tuples.
WITH d AS (
  SELECT collection,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS ok_doc
  FROM request_json),
v AS (SELECT DISTINCT collection, json_extract_string(ok_doc, '$.ip') AS ip,
             json_extract_string(ok_doc, '$.reqTime') AS rt,
             json_extract_string(ok_doc, '$.reqMethod') AS rm,
             json_extract_string(ok_doc, '$.reqURI') AS ru
      FROM d WHERE ok_doc IS NOT NULL),
dist AS (SELECT collection, count(*) AS n FROM v GROUP BY collection),
tot AS (SELECT collection, count(*) AS docs, count(*) FILTER (WHERE ok_doc IS NULL) AS bad
        FROM d GROUP BY collection)
SELECT tot.collection, tot.docs::BIGINT AS docs, tot.bad::BIGINT AS bad_docs,
       coalesce(dist.n, 0)::BIGINT AS distinct_docs
FROM tot LEFT JOIN dist USING (collection)
