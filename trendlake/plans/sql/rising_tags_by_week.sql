-- rising_tags_by_week: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT region, video_id, tags, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats),
r AS (SELECT region, video_id, tags, CAST(date_trunc('week', day) AS DATE) AS week_start FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL),
pieces AS (SELECT region, week_start, video_id, unnest(string_split(tags, '|')) AS p FROM r),
uses AS (SELECT DISTINCT region, week_start, video_id, tag FROM (SELECT region, week_start, video_id, lower(regexp_replace(CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"') THEN substr(p, 2, length(p) - 2) ELSE p END,
         '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS tag FROM pieces) WHERE tag <> '' AND tag <> '[none]'),
c AS (SELECT region, week_start, tag, count(*) AS videos FROM uses GROUP BY ALL),
g AS (SELECT c.region, c.week_start, c.tag, c.videos, coalesce(b.videos, 0) AS previous_videos, c.videos - coalesce(b.videos, 0) AS growth
      FROM c LEFT JOIN c b ON b.region = c.region AND b.tag = c.tag AND b.week_start = c.week_start - 7
      WHERE EXISTS (SELECT 1 FROM r WHERE r.region = c.region AND r.week_start = c.week_start - 7))
SELECT region, week_start, rank, tag, videos, previous_videos, growth
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY region, week_start ORDER BY growth DESC, tag) AS INTEGER) AS rank FROM g WHERE growth > 0)
WHERE rank <= 10
