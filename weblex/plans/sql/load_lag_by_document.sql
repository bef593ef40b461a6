-- For each decodable document, the latest equal request received at or before it was loaded.
WITH l AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log WHERE line IS NOT NULL),
p AS (
  SELECT line_id, received_at, f[1] AS ip,
         CASE WHEN length(f[4]) > 2 THEN substr(f[4], 2) ELSE '' END AS reqTime,
         CASE WHEN length(f[6]) > 2 THEN substr(f[6], 2) ELSE '' END AS reqMethod,
         f[7] AS reqURI
  FROM l WHERE len(f) >= 7),
d AS (
  SELECT object_id, collection, loaded_at,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS ok_doc
  FROM request_json),
m AS (
  SELECT d.object_id, d.collection, d.loaded_at, p.line_id, p.received_at,
         row_number() OVER (PARTITION BY object_id ORDER BY received_at DESC NULLS LAST, line_id) AS nth
  FROM d LEFT JOIN p
    ON p.ip = json_extract_string(ok_doc, '$.ip') AND p.reqTime = json_extract_string(ok_doc, '$.reqTime')
   AND p.reqMethod = json_extract_string(ok_doc, '$.reqMethod') AND p.reqURI = json_extract_string(ok_doc, '$.reqURI')
   AND p.received_at <= d.loaded_at
  WHERE ok_doc IS NOT NULL)
SELECT object_id, collection, line_id, received_at,
       ((epoch_us(loaded_at) - epoch_us(received_at)) // 1000000)::BIGINT AS lag_s
FROM m WHERE nth = 1
