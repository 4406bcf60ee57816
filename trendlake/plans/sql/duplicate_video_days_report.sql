-- duplicate_video_days_report: reference result in DuckDB SQL over the landed tables
WITH r AS (SELECT * FROM video_stats WHERE video_id IS NOT NULL),
k AS (SELECT region, video_id, trending_date, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT region, count(*) AS dr FROM (SELECT DISTINCT * FROM r) GROUP BY region)
SELECT k.region, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, CAST(sum(n) - max(dr) AS BIGINT) AS exact_repeats
FROM k JOIN d USING (region) GROUP BY k.region
