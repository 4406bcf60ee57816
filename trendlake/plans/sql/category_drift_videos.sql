-- category_drift_videos: reference result in DuckDB SQL over the landed tables
WITH s AS (
  SELECT region, video_id, category_id,
         CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
              THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day
  FROM video_stats
  WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{11}') AND category_id IS NOT NULL
), d AS (
  SELECT region, video_id, day, min(category_id) AS category_id FROM s WHERE day IS NOT NULL GROUP BY ALL
), p AS (
  SELECT a.region, a.video_id, a.day, a.category_id,
         (SELECT max(b.day) FROM d b WHERE b.region = a.region AND b.video_id = a.video_id AND b.day < a.day) AS previous_day
  FROM d a
)
SELECT p.region, p.video_id, p.previous_day, p.day, b.category_id AS previous_category_id, p.category_id
FROM p JOIN d b ON b.region = p.region AND b.video_id = p.video_id AND b.day = p.previous_day
WHERE b.category_id <> p.category_id
