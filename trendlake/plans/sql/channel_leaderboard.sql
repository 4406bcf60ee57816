-- channel_leaderboard: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), c AS (
  SELECT region, lower(regexp_replace(channel_title, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS channel_key, count(DISTINCT video_id) AS videos,
         count(DISTINCT video_id || '|' || CAST(day AS VARCHAR)) FILTER (WHERE day IS NOT NULL) AS video_days, max(views) AS peak_views
  FROM s WHERE video_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY ALL)
SELECT region, channel_key, videos, video_days, peak_views,
       CAST(row_number() OVER (PARTITION BY region ORDER BY video_days DESC, videos DESC, channel_key) AS INTEGER) AS rank FROM c
