-- video_trending_summary: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats)
SELECT region, video_id, count(*) AS rows, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS trending_days,
       max(views) AS peak_views,
       first(title ORDER BY day IS NULL, day DESC, landed_at DESC, title ASC NULLS LAST) AS latest_title
FROM s WHERE video_id IS NOT NULL GROUP BY ALL
