-- apply_object_removals: reference result in DuckDB SQL over the landed tables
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
e AS (SELECT object_key, max({'event_time': event_time, 'removed': starts_with(event_name, 'ObjectRemoved:')}) AS last FROM routed
      WHERE event_time IS NOT NULL AND (starts_with(event_name, 'ObjectCreated:') OR starts_with(event_name, 'ObjectRemoved:')) GROUP BY object_key),
f AS (SELECT file_path, regexp_extract(file_path, '^raw_statistics/region=([^/]*)/[^/]+$', 1) AS region,
             coalesce(last.removed, false) AS removed, last.event_time AS event_time
      FROM stat_files LEFT JOIN e ON object_key = file_path WHERE regexp_matches(file_path, '^raw_statistics/region=([^/]*)/[^/]+$'))
SELECT file_path, region, removed, CASE WHEN removed THEN event_time END AS removed_at,
       bool_or(NOT removed) OVER (PARTITION BY region) AS partition_listed
FROM f
