-- tag_cooccurrence_pairs: reference result in DuckDB SQL over the landed tables
WITH pieces AS (SELECT region, video_id, unnest(string_split(tags, '|')) AS p FROM video_stats WHERE video_id IS NOT NULL),
vt AS (SELECT DISTINCT region, video_id, tag FROM (SELECT region, video_id, lower(regexp_replace(CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"') THEN substr(p, 2, length(p) - 2) ELSE p END,
         '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')) AS tag FROM pieces) WHERE tag <> '' AND tag <> '[none]'), t AS (SELECT DISTINCT video_id, tag FROM vt)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos FROM t a JOIN t b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 5
