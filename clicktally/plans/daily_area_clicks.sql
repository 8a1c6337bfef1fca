-- Reference SQL (DuckDB) over the access_log table: daily area clicks.
WITH {click_records}
SELECT day, area, CAST(count(*) AS BIGINT) AS clicks
FROM clicks
GROUP BY day, area
