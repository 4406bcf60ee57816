-- category_history: reference result in DuckDB SQL over the landed tables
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
t AS (SELECT DISTINCT region, fetched_at FROM snap),
n AS (SELECT region, fetched_at,
             row_number() OVER (PARTITION BY region ORDER BY fetched_at) AS snap_no,
             lead(fetched_at) OVER (PARTITION BY region ORDER BY fetched_at) AS next_at
      FROM t),
r AS (SELECT s.region, s.category_id, s.title, s.assignable, s.fetched_at, n.snap_no, n.next_at
      FROM snap s JOIN n ON s.region = n.region AND s.fetched_at = n.fetched_at),
m AS (SELECT *, lag(snap_no) OVER w AS prev_no, lag(title) OVER w AS prev_title, lag(assignable) OVER w AS prev_assignable
      FROM r WINDOW w AS (PARTITION BY region, category_id ORDER BY snap_no)),
v AS (SELECT *, sum(CASE WHEN prev_no IS NULL OR prev_no <> snap_no - 1 OR title IS DISTINCT FROM prev_title
                         OR assignable IS DISTINCT FROM prev_assignable THEN 1 ELSE 0 END)
                  OVER (PARTITION BY region, category_id ORDER BY snap_no) AS version
      FROM m)
SELECT region, category_id,
       first(title ORDER BY snap_no) AS title,
       first(assignable ORDER BY snap_no) AS assignable,
       min(fetched_at) AS valid_from,
       first(next_at ORDER BY snap_no DESC) AS valid_to
FROM v GROUP BY region, category_id, version
