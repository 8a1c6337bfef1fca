-- Reference SQL (DuckDB) over the access_log table: counter reconciliation.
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
, s AS (SELECT * FROM snapshot WHERE day BETWEEN DATE '2025-12-18' AND DATE '2025-12-20'),
  r AS (SELECT * FROM recount WHERE day BETWEEN DATE '2025-12-18' AND DATE '2025-12-20')
SELECT coalesce(s.dimension, r.dimension) AS dimension, coalesce(s.day, r.day) AS day,
       coalesce(s.member, r.member) AS member, s.clicks AS stored, r.clicks AS recounted,
       coalesce(r.clicks, 0) - coalesce(s.clicks, 0) AS difference
FROM s FULL OUTER JOIN r ON s.dimension = r.dimension AND s.day = r.day AND s.member = r.member
