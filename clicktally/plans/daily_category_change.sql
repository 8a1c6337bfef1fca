-- Reference SQL (DuckDB) over the access_log table: daily category change.
WITH {click_records}, daily AS (
    SELECT day, category_id, count(*) AS clicks FROM clicks GROUP BY day, category_id
)
SELECT d.day, d.category_id, CAST(d.clicks AS BIGINT) AS clicks,
       CAST(coalesce(p.clicks, 0) AS BIGINT) AS prev_clicks,
       CAST(d.clicks - coalesce(p.clicks, 0) AS BIGINT) AS change
FROM daily d
LEFT JOIN daily p ON p.category_id = d.category_id AND p.day = d.day - INTERVAL 1 DAY
