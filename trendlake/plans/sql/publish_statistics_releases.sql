-- publish_statistics_releases: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT region, video_id, trending_date, views, landed_at, strftime(timezone('UTC', landed_at), '%Y-%m') AS month FROM video_stats WHERE video_id IS NOT NULL),
r AS (SELECT DISTINCT month AS release FROM s),
ranked AS (
  SELECT release, region, video_id, views,
    row_number() OVER (PARTITION BY release, region, video_id, trending_date ORDER BY landed_at DESC, views DESC NULLS LAST) AS place,
    min(month) OVER (PARTITION BY release, region, video_id, trending_date) AS first_month,
    max(month) OVER (PARTITION BY release, region, video_id, trending_date) AS last_month
  FROM s JOIN r ON s.month <= r.release)
SELECT release, region, count(*) AS rows, count(DISTINCT video_id) AS videos, CAST(sum(views) AS BIGINT) AS total_views,
  count(*) FILTER (WHERE first_month = release) AS new_rows,
  count(*) FILTER (WHERE last_month = release AND first_month < release) AS replaced_rows
FROM ranked WHERE place = 1 GROUP BY release, region
