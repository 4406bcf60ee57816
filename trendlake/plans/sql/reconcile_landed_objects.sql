-- reconcile_landed_objects: reference result in DuckDB SQL over the landed tables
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
  FROM recs),
landed AS (SELECT file_path AS object_key, min(t) AS landed_at FROM (
  SELECT file_path, landed_at AS t FROM stat_files UNION ALL SELECT file_path, fetched_at FROM category_docs) GROUP BY 1),
notified AS (SELECT object_key, min(received_at) AS first_notified_at FROM routed WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY 1)
SELECT coalesce(l.object_key, n.object_key) AS object_key,
       CASE WHEN n.object_key IS NULL THEN 'not_notified' ELSE 'not_landed' END AS status,
       l.landed_at, n.first_notified_at
FROM landed l FULL JOIN notified n ON l.object_key = n.object_key
WHERE l.object_key IS NULL OR n.object_key IS NULL
