-- Reference SQL (DuckDB) over the access_log table: top visitors per day.
WITH {click_records}, daily AS (
    SELECT day, ip, count(*) AS clicks FROM clicks GROUP BY day, ip
), ranked AS (
    SELECT day, ip, CAST(rank() OVER (PARTITION BY day ORDER BY clicks DESC) AS INTEGER) AS rank,
           CAST(clicks AS BIGINT) AS clicks,
           CAST(clicks AS DOUBLE) / sum(clicks) OVER (PARTITION BY day) AS share
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
