-- Reference SQL (DuckDB) over the access_log table: hourly category clicks.
WITH {click_records}
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, category_id, CAST(count(*) AS BIGINT) AS clicks
FROM clicks
GROUP BY day, hour(event_time), category_id
