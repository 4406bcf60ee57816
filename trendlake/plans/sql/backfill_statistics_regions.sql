-- backfill_statistics_regions: reference result in DuckDB SQL over the landed tables
SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description, region FROM video_stats WHERE region IN ('ca', 'gb', 'us', 'de', 'fr')
