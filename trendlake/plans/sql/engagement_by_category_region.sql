-- engagement_by_category_region: reference result in DuckDB SQL over the landed tables
SELECT region, category_id, count(*) AS rows, count(DISTINCT video_id) AS videos, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS likes_per_view,
       CAST(sum(dislikes) AS DOUBLE) / nullif(sum(views), 0) AS dislikes_per_view,
       CAST(sum(comment_count) AS DOUBLE) / nullif(sum(views), 0) AS comments_per_view
FROM video_stats WHERE category_id IS NOT NULL GROUP BY ALL
