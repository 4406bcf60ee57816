-- evaluate_quality_rules: reference result in DuckDB SQL over the landed tables
SELECT 'ColumnCount > 0' AS rule, CAST(17 AS BIGINT) AS observed, true AS passed, count(*) AS row_count FROM video_stats WHERE region IN ('ca', 'gb', 'us')
