-- build_analytics_table: reference result in DuckDB SQL over the landed tables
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
), dim AS (SELECT id, first(snippet_title ORDER BY fetched_at DESC, snippet_title NULLS LAST) AS category_title FROM items GROUP BY id)
SELECT s.video_id, s.trending_date, s.title, s.channel_title, s.category_id, s.publish_time, s.tags, s.views, s.likes, s.dislikes, s.comment_count, s.thumbnail_link, s.comments_disabled, s.ratings_disabled, s.video_error_or_removed, s.description, s.region, dim.category_title
FROM video_stats s JOIN dim ON s.category_id = dim.id WHERE s.region IN ('ca', 'gb', 'us')
