-- engagement_outliers: reference result in DuckDB SQL over the landed tables
WITH rated AS (
  SELECT region, video_id, category_id, views, likes FROM video_stats
  WHERE video_id IS NOT NULL AND category_id IS NOT NULL AND views > 0 AND likes IS NOT NULL
    AND NOT coalesce(ratings_disabled, false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY views DESC, likes DESC, category_id DESC) AS rn
  FROM rated
), v AS (
  SELECT region, video_id, category_id, views, likes, CAST(likes AS DOUBLE) / views AS likes_per_view
  FROM ranked WHERE rn = 1
), g AS (
  SELECT region, category_id, count(*) AS category_videos,
         avg(likes_per_view) AS category_mean, stddev_pop(likes_per_view) AS category_stddev
  FROM v GROUP BY region, category_id
  HAVING count(*) >= 30 AND stddev_pop(likes_per_view) > 0
)
SELECT * FROM (
  SELECT v.region, v.category_id, v.video_id, v.views, v.likes, v.likes_per_view,
         g.category_videos, g.category_mean, g.category_stddev,
         (v.likes_per_view - g.category_mean) / g.category_stddev AS z_score
  FROM v JOIN g USING (region, category_id)
) WHERE abs(z_score) >= 3
