-- cross_region_videos: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), f AS (SELECT region, video_id, min(day) AS fd FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT video_id, count(*) AS regions, first(region ORDER BY fd, region) AS first_region, min(fd) AS first_date, CAST(max(fd) - min(fd) AS INTEGER) AS spread_days
FROM f GROUP BY video_id HAVING count(*) >= 2
