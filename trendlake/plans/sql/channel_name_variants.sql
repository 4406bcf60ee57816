-- channel_name_variants: reference result in DuckDB SQL over the landed tables
WITH k AS (SELECT channel_title, lower(regexp_replace(channel_title, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS channel_key FROM video_stats WHERE channel_title IS NOT NULL)
SELECT channel_key, list_sort(list(DISTINCT channel_title)) AS variants, count(*) AS rows FROM k GROUP BY channel_key HAVING count(DISTINCT channel_title) >= 2
