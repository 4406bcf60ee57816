-- row_quality_outcomes: reference result in DuckDB SQL over the landed tables
WITH r AS (SELECT *,
  coalesce(regexp_full_match(video_id, '[A-Za-z0-9_-]{11}'), false) AS id_valid,
  (CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END) IS NOT NULL AS date_valid,
  coalesce(views IS NOT NULL AND views >= 0, false) AS views_valid,
  category_id IS NOT NULL AS category_present
FROM video_stats)
SELECT region, video_id, trending_date, landed_at,
       list_filter([CASE WHEN NOT id_valid THEN 'id_valid' END, CASE WHEN NOT date_valid THEN 'date_valid' END,
                    CASE WHEN NOT views_valid THEN 'views_valid' END, CASE WHEN NOT category_present THEN 'category_present' END], lambda x: x IS NOT NULL) AS failed_rules
FROM r
