-- cleanse_on_notification: reference result in DuckDB SQL over the landed tables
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
keys AS (SELECT DISTINCT object_key FROM routed WHERE starts_with(event_name, 'ObjectCreated:') AND ends_with(object_key, '.json')),
doc AS (
  SELECT file_path, region, fetched_at, body,
         json_extract(body, '$.items') AS items_json
  FROM category_docs WHERE file_path IN (SELECT object_key FROM keys) AND file_path LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
), el AS (
  SELECT file_path, region, fetched_at, unnest(CAST(items_json AS JSON[])) AS e,
         json_array_length(items_json) AS n_items
  FROM doc WHERE json_type(items_json) = 'ARRAY' AND json_array_length(items_json) > 0
), okdoc AS (
  SELECT file_path FROM el GROUP BY file_path
  HAVING bool_and(coalesce(json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+') AND try_cast(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL, false))
), items AS (
  SELECT el.file_path, region, fetched_at,
         json_extract_string(e, '$.kind') AS kind,
         json_extract_string(e, '$.etag') AS etag,
         CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
         json_extract_string(e, '$.snippet.channelId') AS snippet_channel_id,
         json_extract_string(e, '$.snippet.title') AS snippet_title,
         CAST(json_extract(e, '$.snippet.assignable') AS BOOLEAN) AS snippet_assignable
  FROM el JOIN okdoc USING (file_path)
)
SELECT file_path AS object_key, kind, etag, id, snippet_channel_id, snippet_title, snippet_assignable FROM items
