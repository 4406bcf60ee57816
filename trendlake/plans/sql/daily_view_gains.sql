-- daily_view_gains: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), d AS (SELECT region, video_id, day, first(views ORDER BY landed_at DESC, views DESC NULLS LAST) AS views
  FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT region, video_id, day AS trending_date, views, lag(day) OVER w AS prev_date, views - lag(views) OVER w AS views_gain
FROM d WINDOW w AS (PARTITION BY region, video_id ORDER BY day)
