-- enrich_with_regional_category: reference result in DuckDB SQL over the landed tables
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
), snap AS (SELECT region, file_path, fetched_at, id AS category_id, min(snippet_title) AS title, first(snippet_assignable ORDER BY snippet_title NULLS LAST, snippet_assignable NULLS FIRST) AS assignable FROM items GROUP BY ALL), s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats),
rows AS (SELECT *, CAST(day + 1 AS TIMESTAMPTZ) AS day_end FROM s WHERE category_id IS NOT NULL AND day IS NOT NULL),
pick AS (SELECT rows.*, (SELECT max(fetched_at) FROM (SELECT DISTINCT region, fetched_at FROM snap) t WHERE t.region = rows.region AND t.fetched_at < rows.day_end) AS snapshot_at FROM rows)
SELECT pick.region, pick.video_id, pick.trending_date, pick.category_id, snap.title AS category_title, pick.snapshot_at
FROM pick LEFT JOIN snap ON snap.region = pick.region AND snap.fetched_at = pick.snapshot_at AND snap.category_id = pick.category_id
