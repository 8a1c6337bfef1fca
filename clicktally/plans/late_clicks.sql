-- Reference SQL (DuckDB) over the access_log table: late clicks.
WITH {click_records}, with_open AS (
    SELECT c.day, c.event_time, f.opened_at,
           c.event_time < CAST(f.opened_at AS TIMESTAMP) - INTERVAL 1 HOUR AS late
    FROM clicks c LEFT JOIN log_files f ON f.path = c.file
)
SELECT day, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_clicks,
       CAST(floor(max(epoch(CAST(opened_at AS TIMESTAMP)) - epoch(event_time)) FILTER (WHERE late)) AS BIGINT) AS max_delay_seconds
FROM with_open
GROUP BY day
