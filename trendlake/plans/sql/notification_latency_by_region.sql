-- notification_latency_by_region: reference result in DuckDB SQL over the landed tables
WITH m AS (SELECT message_id, min(received_at) AS received_at, arg_min(body, received_at) AS body FROM object_events GROUP BY message_id),
recs AS (
  SELECT received_at, rec
  FROM m, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS t(rec)
  WHERE json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
), notified AS (
  SELECT url_decode(replace(rec->>'$.s3.object.key', '+', ' ')) AS object_key, min(received_at) AS first_notified_at
  FROM recs WHERE starts_with(rec->>'$.eventName', 'ObjectCreated:') GROUP BY 1
), landed AS (
  SELECT file_path AS object_key, min(landed_at) AS landed_at FROM stat_files GROUP BY 1
), j AS (
  SELECT nullif(regexp_extract(l.object_key, '(?:^|/)region=([^/]+)/', 1), '') AS region,
         CAST(timezone('UTC', l.landed_at) AS DATE) AS day,
         n.first_notified_at IS NOT NULL AS notified,
         (epoch_us(n.first_notified_at) - epoch_us(l.landed_at)) / 1000000.0 AS latency_seconds
  FROM landed l LEFT JOIN notified n USING (object_key)
)
SELECT region, day, count(*) AS files,
       count(*) FILTER (WHERE notified) AS notified_files,
       count(*) FILTER (WHERE NOT notified) AS unnotified_files,
       avg(latency_seconds) AS avg_latency_seconds,
       max(latency_seconds) AS max_latency_seconds,
       count(*) FILTER (WHERE latency_seconds > 3600) AS notified_after_hour
FROM j GROUP BY region, day
