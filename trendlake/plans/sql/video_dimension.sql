-- video_dimension: reference result in DuckDB SQL over the landed tables
WITH v AS (
  SELECT video_id,
         first({'title': title, 'channel_title': channel_title, 'category_id': category_id, 'publish_time': publish_time}
               ORDER BY landed_at DESC, region, views DESC NULLS LAST, title NULLS LAST, channel_title NULLS LAST, category_id NULLS LAST, publish_time NULLS LAST) AS l,
         min(landed_at) AS first_seen, max(landed_at) AS last_seen, count(DISTINCT region) AS regions
  FROM video_stats WHERE video_id IS NOT NULL GROUP BY video_id)
SELECT video_id, l.title AS title, l.channel_title AS channel_title, l.category_id AS category_id, l.publish_time AS publish_time, first_seen, last_seen, regions FROM v
