-- build_daily_video_mart: reference result in DuckDB SQL over the landed tables
WITH doc AS (
  SELECT file_path, region, fetched_at, body,
         json_extract(body, '$.items') AS items_json
  FROM category_docs
  WHERE file_path LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
), el AS (
  SELECT file_path, region, fetched_at, unnest(CAST(items_json AS JSON[])) AS e,
         json_array_length(items_json) AS n_items
  FROM doc WHERE json_type(items_json) = 'ARRAY' AND json_array_length(items_json) > 0
), okdoc AS (
  SELECT file_path FROM el GROUP BY file_path
  HAVING bool_and(coalesce(json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+') AND try_cast(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL, false))
), items AS (
  SELECT el.file_path, region, fetched_at,
         json_extract_string(e, '$.kind') AS kind,
         json_extract_string(e, '$.etag') AS etag,
         CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
         json_extract_string(e, '$.snippet.channelId') AS snippet_channel_id,
         json_extract_string(e, '$.snippet.title') AS snippet_title,
         CAST(json_extract(e, '$.snippet.assignable') AS BOOLEAN) AS snippet_assignable
  FROM el JOIN okdoc USING (file_path)
), snap AS (SELECT region, file_path, fetched_at, id AS category_id, min(snippet_title) AS title, first(snippet_assignable ORDER BY snippet_title NULLS LAST, snippet_assignable NULLS FIRST) AS assignable FROM items GROUP BY ALL),
s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')),
d AS (SELECT region, video_id, day,
             first({'title': title, 'channel_title': channel_title, 'category_id': category_id, 'publish_time': publish_time, 'views': views,
                    'likes': likes, 'dislikes': dislikes, 'comment_count': comment_count} ORDER BY landed_at DESC, views DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST, category_id DESC NULLS LAST, publish_time DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, comment_count DESC NULLS LAST) AS v
      FROM s WHERE day IS NOT NULL GROUP BY ALL),
f AS (SELECT region, video_id, day, unnest(v), CAST(day + 1 AS TIMESTAMPTZ) AS day_end FROM d),
p AS (SELECT *, (SELECT max(fetched_at) FROM snap t WHERE t.region = f.region AND t.fetched_at < f.day_end) AS snapshot_at FROM f)
SELECT p.region, video_id, day AS trending_date, p.title, channel_title, p.category_id, snap.title AS category_title,
       CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_cast(publish_time AS TIMESTAMPTZ) END AS published_at,
       views, likes, dislikes, comment_count, row_number() OVER w AS day_number, views - lag(views) OVER w AS views_gain
FROM p LEFT JOIN snap ON snap.region = p.region AND snap.fetched_at = p.snapshot_at AND snap.category_id = p.category_id
WINDOW w AS (PARTITION BY p.region, video_id ORDER BY day)
