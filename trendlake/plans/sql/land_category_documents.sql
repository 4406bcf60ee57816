-- land_category_documents: reference result in DuckDB SQL over the landed tables
SELECT file_path, CAST(strlen(body) AS BIGINT) AS size_bytes FROM category_docs WHERE ends_with(file_path, '.json')
