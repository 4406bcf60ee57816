-- land_regional_statistics: reference result in DuckDB SQL over the landed tables
WITH f AS (SELECT regexp_extract(file_path, '[^/]*$') AS file_name, content FROM stat_files)
SELECT lower(substr(file_name, 1, 2)) AS region, file_name, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM f WHERE regexp_full_match(file_name, '[A-Za-z]{2}videos.*\.csv')
