-- notification_delays: reference result in DuckDB SQL over the landed tables
WITH e AS (
  SELECT message_id, received_at, CAST(timezone('UTC', received_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY message_id ORDER BY received_at) AS rn,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY' THEN
           list_max(list_transform(CAST(json_extract(body, '$.Records') AS JSON[]),
             lambda x: epoch_us(received_at) - epoch_us(try_cast(x->>'$.eventTime' AS TIMESTAMPTZ)))) END AS delay_us
  FROM object_events)
SELECT day, count(*) AS deliveries, count(DISTINCT message_id) AS messages, count(*) FILTER (WHERE rn > 1) AS redeliveries,
       max(delay_us) / 1000000.0 AS max_delay_seconds
FROM e GROUP BY day
