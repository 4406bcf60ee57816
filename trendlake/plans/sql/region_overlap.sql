-- region_overlap: reference result in DuckDB SQL over the landed tables
WITH s AS (
  SELECT region, video_id,
         CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
              THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day
  FROM video_stats
  WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')
), f AS (
  SELECT region, video_id, min(day) AS fd FROM s WHERE day IS NOT NULL GROUP BY region, video_id
), n AS (SELECT region, count(*) AS videos FROM f GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, na.videos AS videos_a, nb.videos AS videos_b,
       count(*) AS shared_videos,
       count(*) / (na.videos + nb.videos - count(*)) AS jaccard,
       count(*) FILTER (WHERE a.fd < b.fd) AS first_in_a,
       count(*) FILTER (WHERE b.fd < a.fd) AS first_in_b,
       count(*) FILTER (WHERE a.fd = b.fd) AS same_day
FROM f a JOIN f b ON a.video_id = b.video_id AND a.region < b.region
JOIN n na ON na.region = a.region JOIN n nb ON nb.region = b.region
GROUP BY a.region, b.region, na.videos, nb.videos
