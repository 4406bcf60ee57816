-- trending_streaks: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), d AS (SELECT DISTINCT region, video_id, day FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT region, video_id, min(day) AS start_date, max(day) AS end_date, CAST(max(day) - min(day) + 1 AS INTEGER) AS days FROM g GROUP BY region, video_id, grp
