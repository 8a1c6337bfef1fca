-- Reference SQL (DuckDB) over the access_log table: visitor sessions.
WITH {click_records}, ordered AS (
    SELECT ip, event_time, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS prev
    FROM clicks
), flagged AS (
    SELECT ip, event_time,
           CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) >= 1800 THEN 1 ELSE 0 END AS starts
    FROM ordered
), numbered AS (
    SELECT ip, event_time,
           sum(starts) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS clicks,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds
FROM numbered
GROUP BY ip, session_no
