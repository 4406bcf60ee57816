-- monthly_category_engagement: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats)
SELECT region, strftime(day, '%Y-%m') AS month, category_id, count(*) AS rows, count(DISTINCT video_id) AS videos,
       CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS likes_per_view,
       CAST(sum(dislikes) AS DOUBLE) / nullif(sum(views), 0) AS dislikes_per_view,
       CAST(sum(comment_count) AS DOUBLE) / nullif(sum(views), 0) AS comments_per_view
FROM s WHERE category_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
