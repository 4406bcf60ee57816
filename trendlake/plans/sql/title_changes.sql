-- title_changes: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats)
SELECT region, video_id, count(DISTINCT title) AS distinct_titles,
       first(title ORDER BY day IS NULL, day, landed_at, title) AS first_title,
       first(title ORDER BY day IS NULL DESC, day DESC, landed_at DESC, title DESC) AS last_title
FROM s WHERE video_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL HAVING count(DISTINCT title) > 1
