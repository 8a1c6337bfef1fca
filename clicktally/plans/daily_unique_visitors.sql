-- Reference SQL (DuckDB) over the access_log table: daily unique visitors.
WITH {click_records}
SELECT day, category_id, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT ip) AS BIGINT) AS visitors
FROM clicks
GROUP BY day, category_id
