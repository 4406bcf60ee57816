-- trending_cube: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats),
d AS (SELECT region, video_id, day,
             first({'category_id': category_id, 'views': views, 'likes': likes}
                   ORDER BY landed_at DESC, views DESC NULLS LAST, likes DESC NULLS LAST, category_id) AS v
      FROM s WHERE video_id IS NOT NULL AND category_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
f AS (SELECT region, video_id, v.category_id AS category_id, strftime(day, '%Y-%m') AS month, v.views AS views, v.likes AS likes FROM d)
SELECT region, category_id, month, count(DISTINCT video_id) AS videos, count(*) AS video_days,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS likes_per_view
FROM f GROUP BY CUBE (region, category_id, month) HAVING count(*) > 0
