-- Reference SQL (DuckDB) over the access_log table: top categories per day.
WITH {click_records}, daily AS (
    SELECT day, category_id, count(*) AS clicks FROM clicks GROUP BY day, category_id
), ranked AS (
    SELECT day, category_id, CAST(rank() OVER (PARTITION BY day ORDER BY clicks DESC) AS INTEGER) AS rank,
           CAST(clicks AS BIGINT) AS clicks
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
