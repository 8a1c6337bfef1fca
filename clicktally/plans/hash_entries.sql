-- Reference SQL (DuckDB) over the access_log table: hash entries.
WITH {click_records}, counters AS (
    SELECT 'categaryCounts' AS hash, day, CAST(category_id AS VARCHAR) AS member, count(*) AS clicks
    FROM clicks GROUP BY day, category_id
    UNION ALL
    SELECT 'referCounts', day, referrer_host, count(*)
    FROM clicks WHERE referrer_host IS NOT NULL GROUP BY day, referrer_host
    UNION ALL
    SELECT 'areaCounts', day, area, count(*)
    FROM clicks GROUP BY day, area
)
SELECT hash, strftime(day, '%Y%m%d') || '_' || member AS field, CAST(clicks AS BIGINT) AS clicks
FROM counters
