-- Decodable JSON object documents with their four members (null when missing).
WITH d AS (
  SELECT object_id, collection,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS ok_doc
  FROM request_json)
SELECT object_id, collection, json_extract_string(ok_doc, '$.ip') AS ip,
       json_extract_string(ok_doc, '$.reqTime') AS reqTime,
       json_extract_string(ok_doc, '$.reqMethod') AS reqMethod,
       json_extract_string(ok_doc, '$.reqURI') AS reqURI
FROM d WHERE ok_doc IS NOT NULL
