-- Reference SQL (DuckDB) over the access_log table: daily category status clicks.
WITH {click_records}
SELECT day, category_id, status, CAST(count(*) AS BIGINT) AS clicks
FROM clicks
GROUP BY day, category_id, status
