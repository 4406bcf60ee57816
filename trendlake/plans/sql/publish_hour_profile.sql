-- publish_hour_profile: reference result in DuckDB SQL over the landed tables
WITH v AS (SELECT region, video_id, min(publish_time) AS p FROM video_stats WHERE video_id IS NOT NULL AND (regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL) GROUP BY ALL)
SELECT region, CAST(substr(p, 12, 2) AS INTEGER) AS hour, count(*) AS videos FROM v GROUP BY ALL
