-- quality_rule_summary: reference result in DuckDB SQL over the landed tables
WITH r AS (SELECT *,
  coalesce(regexp_full_match(video_id, '[A-Za-z0-9_-]{11}'), false) AS id_valid,
  (CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END) IS NOT NULL AS date_valid,
  coalesce(views IS NOT NULL AND views >= 0, false) AS views_valid,
  category_id IS NOT NULL AS category_present
FROM video_stats), g AS (
  SELECT region, count(*) AS rows,
         count(*) FILTER (WHERE NOT id_valid) AS id_valid, count(*) FILTER (WHERE NOT date_valid) AS date_valid,
         count(*) FILTER (WHERE NOT views_valid) AS views_valid, count(*) FILTER (WHERE NOT category_present) AS category_present
  FROM r GROUP BY region)
SELECT region, rule, rows, failed, failed / rows AS failed_share FROM g
UNPIVOT (failed FOR rule IN (id_valid, date_valid, views_valid, category_present))
