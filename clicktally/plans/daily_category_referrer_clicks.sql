-- Reference SQL (DuckDB) over the access_log table: daily category referrer clicks.
WITH {click_records}
SELECT day, category_id, referrer_host, CAST(count(*) AS BIGINT) AS clicks
FROM clicks
WHERE referrer_host IS NOT NULL
GROUP BY day, category_id, referrer_host
