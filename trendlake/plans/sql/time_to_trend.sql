-- time_to_trend: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), v AS (SELECT region, video_id, min(publish_time) FILTER (WHERE (regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)) AS p, min(day) AS fd
  FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
c AS (SELECT v.region, v.video_id, v.p, v.fd, min(s.category_id) AS cat FROM v JOIN s ON s.region = v.region AND s.video_id = v.video_id AND s.day = v.fd GROUP BY ALL),
l AS (SELECT region, cat, fd - CAST(substr(p, 1, 10) AS DATE) AS lag FROM c WHERE p IS NOT NULL AND cat IS NOT NULL)
SELECT region, cat AS category_id, count(*) AS videos, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag, avg(lag) AS avg_lag FROM l GROUP BY ALL
