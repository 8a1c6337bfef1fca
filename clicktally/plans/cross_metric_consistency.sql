-- Reference SQL (DuckDB) over the access_log table: cross metric consistency.
WITH {click_records}, per_day AS (
    SELECT day,
           CAST(count(*) AS BIGINT) AS category_total,
           CAST(count(referrer_host) AS BIGINT) AS referrer_total,
           CAST(count(area) AS BIGINT) AS area_total,
           CAST(count(*) - count(referrer_host) AS BIGINT) AS hostless
    FROM clicks
    GROUP BY day
)
SELECT day, category_total, referrer_total, area_total, hostless,
       category_total = area_total AND area_total = referrer_total + hostless AS consistent
FROM per_day
