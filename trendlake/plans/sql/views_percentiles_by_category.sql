-- views_percentiles_by_category: reference result in DuckDB SQL over the landed tables
WITH v AS (SELECT region, video_id, category_id, max(views) AS value FROM video_stats
  WHERE video_id IS NOT NULL AND category_id IS NOT NULL AND views IS NOT NULL GROUP BY ALL),
r AS (SELECT category_id, value, row_number() OVER (PARTITION BY category_id ORDER BY value) AS rn, count(*) OVER (PARTITION BY category_id) AS n FROM v)
SELECT category_id, max(n) AS videos,
       max(value) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50,
       max(value) FILTER (WHERE rn = (n * 90 + 99) // 100) AS p90,
       max(value) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99
FROM r GROUP BY category_id
