-- rolling_7day_category_views: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), vd AS (SELECT region, video_id, day, max(views) AS views, min(category_id) AS cat FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL), x AS (SELECT region, cat, day, sum(views) AS daily FROM vd WHERE cat IS NOT NULL AND views IS NOT NULL GROUP BY ALL)
SELECT region, cat AS category_id, day AS trending_date, CAST(daily AS BIGINT) AS daily_views,
       CAST(sum(daily) OVER (PARTITION BY region, cat ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d_views
FROM x
