-- channel_category_mix: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), u AS (
  SELECT DISTINCT region, lower(regexp_replace(channel_title, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS channel_key, category_id, video_id, day FROM s
  WHERE video_id IS NOT NULL AND channel_title IS NOT NULL AND category_id IS NOT NULL AND day IS NOT NULL),
c AS (SELECT region, channel_key, category_id, count(*) AS video_days FROM u GROUP BY ALL)
SELECT region, channel_key, category_id, video_days, video_days / sum(video_days) OVER (PARTITION BY region, channel_key) AS share FROM c
