-- Reference SQL (DuckDB) over the access_log table: top referrer hosts per day.
WITH {click_records}, daily AS (
    SELECT day, referrer_host, count(*) AS clicks
    FROM clicks WHERE referrer_host IS NOT NULL GROUP BY day, referrer_host
), ranked AS (
    SELECT day, referrer_host, CAST(rank() OVER (PARTITION BY day ORDER BY clicks DESC) AS INTEGER) AS rank,
           CAST(clicks AS BIGINT) AS clicks
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
