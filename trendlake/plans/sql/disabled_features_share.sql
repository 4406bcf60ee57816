-- disabled_features_share: reference result in DuckDB SQL over the landed tables
WITH v AS (SELECT region, video_id, category_id, coalesce(bool_or(comments_disabled), false) AS c, coalesce(bool_or(ratings_disabled), false) AS r
  FROM video_stats WHERE video_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
SELECT category_id, count(*) AS videos, avg(CAST(c AS DOUBLE)) AS comments_off_share, avg(CAST(r AS DOUBLE)) AS ratings_off_share FROM v GROUP BY ALL
