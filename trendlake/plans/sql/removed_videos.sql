-- removed_videos: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), g AS (SELECT region, video_id, max(day) AS ld FROM s WHERE video_id IS NOT NULL GROUP BY ALL)
SELECT s.region, s.video_id, count(*) FILTER (WHERE video_error_or_removed) AS flagged_rows,
       min(day) FILTER (WHERE video_error_or_removed) AS first_flagged_date,
       max(views) FILTER (WHERE s.day = g.ld) AS last_views
FROM s JOIN g ON s.region = g.region AND s.video_id = g.video_id
GROUP BY s.region, s.video_id HAVING count(*) FILTER (WHERE video_error_or_removed) > 0
