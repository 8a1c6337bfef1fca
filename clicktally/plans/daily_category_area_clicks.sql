-- Reference SQL (DuckDB) over the access_log table: daily category area clicks.
WITH {click_records}
SELECT day, category_id, area, CAST(count(*) AS BIGINT) AS clicks
FROM clicks
GROUP BY day, category_id, area
