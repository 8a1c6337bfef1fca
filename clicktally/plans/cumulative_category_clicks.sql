-- Reference SQL (DuckDB) over the access_log table: cumulative category clicks.
WITH {click_records}, daily AS (
    SELECT day, category_id, count(*) AS clicks FROM clicks GROUP BY day, category_id
)
SELECT day, category_id, CAST(clicks AS BIGINT) AS clicks,
       CAST(sum(clicks) OVER (PARTITION BY category_id ORDER BY day) AS BIGINT) AS cumulative_clicks
FROM daily
