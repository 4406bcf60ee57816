-- daily_trending_volume: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats)
SELECT region, day AS trending_date, count(*) AS rows, count(DISTINCT video_id) AS videos FROM s WHERE day IS NOT NULL GROUP BY ALL
