-- Decoded tuples stored more than once in a collection, with copies and load range.
WITH d AS (
  SELECT collection, loaded_at,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS ok_doc
  FROM request_json),
v AS (
  SELECT collection, loaded_at, json_extract_string(ok_doc, '$.ip') AS ip,
         json_extract_string(ok_doc, '$.reqTime') AS reqTime,
         json_extract_string(ok_doc, '$.reqMethod') AS reqMethod,
         json_extract_string(ok_doc, '$.reqURI') AS reqURI
  FROM d WHERE ok_doc IS NOT NULL)
SELECT collection, ip, reqTime, reqMethod, reqURI, count(*)::BIGINT AS copies,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM v GROUP BY collection, ip, reqTime, reqMethod, reqURI HAVING count(*) > 1
