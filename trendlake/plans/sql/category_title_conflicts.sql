-- category_title_conflicts: reference result in DuckDB SQL over the landed tables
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
), p AS (SELECT DISTINCT id, snippet_title AS title FROM items WHERE id IS NOT NULL AND snippet_title IS NOT NULL),
t AS (SELECT id, list_sort(list(title)) AS titles FROM p GROUP BY id),
sh AS (SELECT a.id, list_sort(list(DISTINCT b.id)) AS shared FROM p a JOIN p b ON a.title = b.title AND a.id <> b.id GROUP BY a.id)
SELECT t.id AS category_id, titles, coalesce(shared, CAST([] AS BIGINT[])) AS shared_with FROM t LEFT JOIN sh USING (id)
WHERE len(titles) > 1 OR len(coalesce(shared, CAST([] AS BIGINT[]))) > 0
