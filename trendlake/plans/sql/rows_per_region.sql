-- rows_per_region: reference result in DuckDB SQL over the landed tables
SELECT region, count(*) AS rows, count(DISTINCT video_id) AS videos FROM video_stats GROUP BY region
