-- write_mode_outcomes: reference result in DuckDB SQL over the landed tables
WITH first AS (SELECT region, count(*) AS n FROM video_stats WHERE region IN ('ca', 'gb', 'us') AND landed_at < TIMESTAMPTZ '2020-08-01 00:00:00+00' GROUP BY 1),
second AS (SELECT region, count(*) AS n FROM video_stats WHERE region = 'ca' AND landed_at >= TIMESTAMPTZ '2020-08-01 00:00:00+00' GROUP BY 1),
appended AS (SELECT region, sum(n) AS n FROM (SELECT * FROM first UNION ALL SELECT * FROM second) GROUP BY 1)
SELECT 'append' AS mode, region, CAST(n AS BIGINT) AS rows FROM appended
UNION ALL SELECT 'overwrite', region, n FROM second
UNION ALL SELECT 'overwrite_partitions', region, n FROM second
UNION ALL SELECT 'overwrite_partitions', region, n FROM first WHERE region NOT IN (SELECT region FROM second)
