-- route_object_notifications: reference result in DuckDB SQL over the landed tables
WITH m AS (SELECT message_id, min(received_at) AS received_at, arg_min(body, received_at) AS body FROM object_events GROUP BY message_id),
recs AS (
  SELECT message_id, received_at, rec, CAST(idx - 1 AS INTEGER) AS record_index
  FROM m, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) WITH ORDINALITY AS t(rec, idx)
  WHERE json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
), routed AS (
  SELECT message_id, record_index, received_at,
         rec->>'$.eventName' AS event_name,
         try_cast(rec->>'$.eventTime' AS TIMESTAMPTZ) AS event_time,
         rec->>'$.s3.bucket.name' AS bucket,
         url_decode(replace(rec->>'$.s3.object.key', '+', ' ')) AS object_key,
         try_cast(rec->>'$.s3.object.size' AS BIGINT) AS object_size
  FROM recs)
SELECT message_id, record_index, received_at, event_name, event_time, bucket, object_key, object_size,
       's3://' || bucket || '/' || object_key AS uri
FROM routed
