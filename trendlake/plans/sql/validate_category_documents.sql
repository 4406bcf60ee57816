-- validate_category_documents: reference result in DuckDB SQL over the landed tables
WITH d AS (
  SELECT file_path,
         CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS body,
         ends_with(file_path, '.json') AS json_name,
         coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END) = 'OBJECT' AS one_object
  FROM category_docs
), a AS (
  SELECT *, CASE WHEN one_object AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                 THEN CAST(json_extract(body, '$.items') AS JSON[]) END AS els
  FROM d
), s AS (
  SELECT file_path, json_name, one_object, els,
         coalesce(len(els), 0) AS n,
         list_bool_or(list_transform(els, lambda e: NOT coalesce(json_type(e, '$.id') = 'VARCHAR'
             AND regexp_full_match(e->>'$.id', '[0-9]+') AND try_cast(e->>'$.id' AS BIGINT) IS NOT NULL, false))) AS any_bad,
         len(list_distinct(list_transform(els, lambda e: coalesce(e->>'$.id', '<null>')))) AS distinct_ids
  FROM a
), t AS (
  SELECT *, CASE WHEN NOT json_name THEN 'not_json_name' WHEN NOT one_object THEN 'invalid_json'
                 WHEN n = 0 THEN 'no_items' WHEN any_bad THEN 'bad_id' ELSE 'ok' END AS status FROM s)
SELECT file_path, status,
       CASE WHEN status NOT IN ('not_json_name', 'invalid_json') THEN CAST(n AS BIGINT) END AS items,
       CASE WHEN status IN ('ok', 'bad_id') THEN CAST(n - distinct_ids AS BIGINT) END AS duplicate_ids
FROM t
