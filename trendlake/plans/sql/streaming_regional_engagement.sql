-- streaming_regional_engagement: reference result in DuckDB SQL over the landed tables
SELECT region, count(*) AS rows, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS likes_per_view
FROM video_stats GROUP BY region
