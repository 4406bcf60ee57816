-- sync_region_partitions: reference result in DuckDB SQL over the landed tables
SELECT regexp_extract(file_path, '^raw_statistics/region=([^/]*)/[^/]+$', 1) AS region, count(*) AS files,
       CAST(sum(octet_length(content)) AS BIGINT) AS bytes
FROM stat_files WHERE regexp_matches(file_path, '^raw_statistics/region=[^/]*/[^/]+$') GROUP BY 1
