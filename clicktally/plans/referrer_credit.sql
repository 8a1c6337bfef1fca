-- Reference SQL (DuckDB) over the access_log table: referrer credit.
WITH {click_records}, sources AS (
    SELECT ip, event_time AS source_time, min(referrer_host) AS host
    FROM clicks WHERE referrer_host <> 'NoneRefer' GROUP BY ip, event_time
), others AS (
    SELECT ip, day, event_time FROM clicks WHERE referrer_host IS NULL OR referrer_host = 'NoneRefer'
), credited AS (
    SELECT o.day, CASE WHEN s.source_time >= o.event_time - INTERVAL 30 MINUTE THEN s.host END AS host
    FROM others o ASOF LEFT JOIN sources s ON o.ip = s.ip AND o.event_time >= s.source_time
), every_click AS (
    SELECT day, referrer_host, 0 AS inherited FROM clicks WHERE referrer_host <> 'NoneRefer'
    UNION ALL
    SELECT day, coalesce(host, 'NoneRefer'), CAST(host IS NOT NULL AS INTEGER) FROM credited
)
SELECT day, referrer_host, count(*) AS clicks, CAST(sum(inherited) AS BIGINT) AS inherited
FROM every_click GROUP BY day, referrer_host
