-- category_share_by_day: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), vd AS (SELECT region, video_id, day, max(views) AS views, min(category_id) AS cat FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL), c AS (SELECT region, day, cat, count(*) AS n FROM vd WHERE cat IS NOT NULL GROUP BY ALL)
SELECT region, day AS trending_date, cat AS category_id, n AS video_days, n / sum(n) OVER (PARTITION BY region, day) AS share FROM c
