-- Reference SQL (DuckDB) over the access_log table: daily category share.
WITH {click_records}, daily AS (
    SELECT day, category_id, count(*) AS clicks FROM clicks GROUP BY day, category_id
)
SELECT day, category_id, CAST(clicks AS BIGINT) AS clicks,
       CAST(clicks AS DOUBLE) / sum(clicks) OVER (PARTITION BY day) AS share
FROM daily
