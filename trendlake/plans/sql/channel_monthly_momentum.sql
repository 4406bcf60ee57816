-- channel_monthly_momentum: reference result in DuckDB SQL over the landed tables
WITH s AS (
  SELECT region, lower(regexp_replace(channel_title, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS channel_key, video_id,
         CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
              THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day
  FROM video_stats
  WHERE video_id IS NOT NULL AND channel_title IS NOT NULL
), m AS (
  SELECT region, channel_key, CAST(date_trunc('month', day) AS DATE) AS month,
         count(DISTINCT video_id) AS videos, count(DISTINCT (video_id, day)) AS video_days
  FROM s WHERE day IS NOT NULL GROUP BY ALL
)
SELECT c.region, c.channel_key, c.month, c.videos, c.video_days,
       coalesce(p.video_days, 0) AS previous_video_days,
       c.video_days - coalesce(p.video_days, 0) AS video_days_change
FROM m c LEFT JOIN m p
  ON p.region = c.region AND p.channel_key = c.channel_key AND p.month + INTERVAL 1 MONTH = c.month
