-- Reference SQL (DuckDB) over the hash_snapshot table: snapshot counters.
WITH snap_rows AS (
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
)
SELECT dimension, day, member, clicks FROM snapshot
