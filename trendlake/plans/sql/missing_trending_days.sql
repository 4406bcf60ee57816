-- missing_trending_days: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), p AS (SELECT DISTINCT region, day FROM s WHERE day IS NOT NULL),
b AS (SELECT region, min(day) AS lo, max(day) AS hi FROM p GROUP BY region),
cal AS (SELECT region, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT region, day AS missing_date FROM cal ANTI JOIN p USING (region, day)
