-- late_arrival_report: reference result in DuckDB SQL over the landed tables
WITH s AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END AS day FROM video_stats), x AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) - day AS delay FROM s)
SELECT region, count(*) AS rows, count(day) AS dated_rows, count(*) FILTER (WHERE delay > 1) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days FROM x GROUP BY region
