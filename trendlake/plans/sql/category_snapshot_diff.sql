-- category_snapshot_diff: reference result in DuckDB SQL over the landed tables
WITH doc AS (
  SELECT file_path, region, fetched_at, body,
         json_extract(body, '$.items') AS items_json
  FROM category_docs
  WHERE file_path LIKE '%.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
), el AS (
  SELECT file_path, region, fetched_at, unnest(CAST(items_json AS JSON[])) AS e
  FROM doc WHERE json_type(items_json) = 'ARRAY' AND json_array_length(items_json) > 0
), okdoc AS (
  SELECT file_path FROM el GROUP BY file_path
  HAVING bool_and(coalesce(json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+') AND try_cast(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL, false))
), items AS (
  SELECT region, fetched_at,
         CAST(json_extract_string(e, '$.id') AS BIGINT) AS category_id,
         json_extract_string(e, '$.snippet.title') AS title,
         CAST(json_extract(e, '$.snippet.assignable') AS BOOLEAN) AS assignable
  FROM el JOIN okdoc USING (file_path)
), snap AS (
  SELECT region, fetched_at, category_id, min(title) AS title,
         first(assignable ORDER BY title, assignable) AS assignable
  FROM items GROUP BY region, fetched_at, category_id
), n AS (
  SELECT region, fetched_at,
         row_number() OVER (PARTITION BY region ORDER BY fetched_at) AS snap_no,
         lag(fetched_at) OVER (PARTITION BY region ORDER BY fetched_at) AS previous_fetched_at
  FROM (SELECT DISTINCT region, fetched_at FROM snap)
), r AS (
  SELECT s.*, n.snap_no, n.previous_fetched_at FROM snap s JOIN n USING (region, fetched_at)
), listed AS (
  -- ids in a snapshot: new, or changed since the previous snapshot
  SELECT c.region, c.fetched_at, c.previous_fetched_at, c.category_id,
         CASE WHEN p.category_id IS NULL THEN 'added'
              WHEN c.title IS DISTINCT FROM p.title THEN 'retitled'
              WHEN c.assignable IS DISTINCT FROM p.assignable THEN 'reflagged' END AS change,
         p.title AS previous_title, c.title, p.assignable AS previous_assignable, c.assignable
  FROM r c LEFT JOIN r p
    ON p.region = c.region AND p.category_id = c.category_id AND p.snap_no = c.snap_no - 1
), dropped AS (
  -- ids of a snapshot that the region's next snapshot no longer lists
  SELECT nx.region, nx.fetched_at, nx.previous_fetched_at, p.category_id, 'removed' AS change,
         p.title AS previous_title, NULL AS title, p.assignable AS previous_assignable, NULL AS assignable
  FROM r p JOIN n nx ON nx.region = p.region AND nx.snap_no = p.snap_no + 1
  WHERE NOT EXISTS (SELECT 1 FROM r c WHERE c.region = p.region AND c.snap_no = p.snap_no + 1
                                        AND c.category_id = p.category_id)
)
SELECT * FROM listed WHERE change IS NOT NULL
UNION ALL
SELECT * FROM dropped
