-- tag_trend_lifecycle: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats),
pieces AS (SELECT region, video_id, day, unnest(string_split(tags, '|')) AS p FROM s WHERE video_id IS NOT NULL AND day IS NOT NULL),
u AS (SELECT DISTINCT region, video_id, day, tag FROM (SELECT region, video_id, day, lower(regexp_replace(CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"') THEN substr(p, 2, length(p) - 2) ELSE p END, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS tag FROM pieces) WHERE tag <> '' AND tag <> '[none]')
SELECT region, tag, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS days, count(DISTINCT video_id) AS videos
FROM u GROUP BY region, tag
