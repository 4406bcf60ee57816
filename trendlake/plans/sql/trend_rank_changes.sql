-- trend_rank_changes: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), vd AS (SELECT region, video_id, day, max(views) AS views, min(category_id) AS cat FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, day ORDER BY views DESC, video_id) AS INTEGER) AS rank FROM vd WHERE views IS NOT NULL)
SELECT a.region, a.day AS trending_date, a.video_id, a.views, a.rank, b.rank AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON a.region = b.region AND a.video_id = b.video_id AND b.day = a.day - 1
