-- column_profile: reference result in DuckDB SQL over the landed tables
WITH c AS (SELECT * FROM video_stats WHERE region IN ('ca', 'gb', 'us'))
SELECT 'video_id' AS column_name, count(*) AS rows, count(*) - count(video_id) AS nulls, count(DISTINCT video_id) AS distinct_values, CAST(min(video_id) AS VARCHAR) AS min_value, CAST(max(video_id) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'trending_date' AS column_name, count(*) AS rows, count(*) - count(trending_date) AS nulls, count(DISTINCT trending_date) AS distinct_values, CAST(min(trending_date) AS VARCHAR) AS min_value, CAST(max(trending_date) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'title' AS column_name, count(*) AS rows, count(*) - count(title) AS nulls, count(DISTINCT title) AS distinct_values, CAST(min(title) AS VARCHAR) AS min_value, CAST(max(title) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'channel_title' AS column_name, count(*) AS rows, count(*) - count(channel_title) AS nulls, count(DISTINCT channel_title) AS distinct_values, CAST(min(channel_title) AS VARCHAR) AS min_value, CAST(max(channel_title) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values, CAST(min(category_id) AS VARCHAR) AS min_value, CAST(max(category_id) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'publish_time' AS column_name, count(*) AS rows, count(*) - count(publish_time) AS nulls, count(DISTINCT publish_time) AS distinct_values, CAST(min(publish_time) AS VARCHAR) AS min_value, CAST(max(publish_time) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'tags' AS column_name, count(*) AS rows, count(*) - count(tags) AS nulls, count(DISTINCT tags) AS distinct_values, CAST(min(tags) AS VARCHAR) AS min_value, CAST(max(tags) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'views' AS column_name, count(*) AS rows, count(*) - count(views) AS nulls, count(DISTINCT views) AS distinct_values, CAST(min(views) AS VARCHAR) AS min_value, CAST(max(views) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'likes' AS column_name, count(*) AS rows, count(*) - count(likes) AS nulls, count(DISTINCT likes) AS distinct_values, CAST(min(likes) AS VARCHAR) AS min_value, CAST(max(likes) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'dislikes' AS column_name, count(*) AS rows, count(*) - count(dislikes) AS nulls, count(DISTINCT dislikes) AS distinct_values, CAST(min(dislikes) AS VARCHAR) AS min_value, CAST(max(dislikes) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'comment_count' AS column_name, count(*) AS rows, count(*) - count(comment_count) AS nulls, count(DISTINCT comment_count) AS distinct_values, CAST(min(comment_count) AS VARCHAR) AS min_value, CAST(max(comment_count) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'thumbnail_link' AS column_name, count(*) AS rows, count(*) - count(thumbnail_link) AS nulls, count(DISTINCT thumbnail_link) AS distinct_values, CAST(min(thumbnail_link) AS VARCHAR) AS min_value, CAST(max(thumbnail_link) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'comments_disabled' AS column_name, count(*) AS rows, count(*) - count(comments_disabled) AS nulls, count(DISTINCT comments_disabled) AS distinct_values, CAST(min(comments_disabled) AS VARCHAR) AS min_value, CAST(max(comments_disabled) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'ratings_disabled' AS column_name, count(*) AS rows, count(*) - count(ratings_disabled) AS nulls, count(DISTINCT ratings_disabled) AS distinct_values, CAST(min(ratings_disabled) AS VARCHAR) AS min_value, CAST(max(ratings_disabled) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'video_error_or_removed' AS column_name, count(*) AS rows, count(*) - count(video_error_or_removed) AS nulls, count(DISTINCT video_error_or_removed) AS distinct_values, CAST(min(video_error_or_removed) AS VARCHAR) AS min_value, CAST(max(video_error_or_removed) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls, count(DISTINCT description) AS distinct_values, CAST(min(description) AS VARCHAR) AS min_value, CAST(max(description) AS VARCHAR) AS max_value FROM c
UNION ALL
SELECT 'region' AS column_name, count(*) AS rows, count(*) - count(region) AS nulls, count(DISTINCT region) AS distinct_values, CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value FROM c
