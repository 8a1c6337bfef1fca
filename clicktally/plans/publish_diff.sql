-- Reference SQL (DuckDB) over the access_log table: publish diff.
WITH {click_records}, snap_rows AS (
    SELECT hash, field, value FROM hash_snapshot
), snap_parsed AS (
    SELECT hash, field, value,
           CASE hash WHEN 'categaryCounts' THEN 'category' WHEN 'referCounts' THEN 'referrer'
                     WHEN 'areaCounts' THEN 'area' END AS dimension,
           CASE WHEN regexp_matches(field, '^[0-9]{8}_')
                THEN CAST(try_strptime(substr(field, 1, 8), '%Y%m%d') AS DATE) END AS day,
           substr(field, 10) AS member,
           CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS clicks
    FROM snap_rows
), snapshot AS (
    SELECT dimension, day, member, clicks FROM snap_parsed
    WHERE dimension IS NOT NULL AND day IS NOT NULL AND clicks IS NOT NULL
), recount AS (
    SELECT 'category' AS dimension, day, CAST(category_id AS VARCHAR) AS member, CAST(count(*) AS BIGINT) AS clicks
    FROM clicks GROUP BY day, category_id
    UNION ALL
    SELECT 'referrer', day, referrer_host, CAST(count(*) AS BIGINT)
    FROM clicks WHERE referrer_host IS NOT NULL GROUP BY day, referrer_host
    UNION ALL
    SELECT 'area', day, area, CAST(count(*) AS BIGINT)
    FROM clicks GROUP BY day, area
)
, merged AS (
    SELECT dimension, day, member, sum(clicks) AS clicks
    FROM (SELECT * FROM snapshot UNION ALL SELECT * FROM recount)
    GROUP BY dimension, day, member
), entries AS (
    SELECT CASE dimension WHEN 'category' THEN 'categaryCounts' WHEN 'referrer' THEN 'referCounts'
                          ELSE 'areaCounts' END AS hash,
           strftime(day, '%Y%m%d') || '_' || member AS field, CAST(clicks AS BIGINT) AS new_clicks
    FROM merged
), stored AS (
    SELECT hash, field, min(value) AS stored FROM hash_snapshot GROUP BY hash, field
)
SELECT e.hash, e.field, s.stored, e.new_clicks
FROM entries e LEFT JOIN stored s USING (hash, field)
WHERE s.stored IS NULL OR s.stored <> CAST(e.new_clicks AS VARCHAR)
