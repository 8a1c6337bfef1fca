-- Reference SQL (DuckDB) over the access_log table: member variants.
WITH {click_records}, counters AS (
    SELECT 'category' AS dimension, CAST(category_id AS VARCHAR) AS member, count(*) AS clicks
    FROM clicks GROUP BY category_id
    UNION ALL
    SELECT 'referrer', referrer_host, count(*)
    FROM clicks WHERE referrer_host IS NOT NULL GROUP BY referrer_host
    UNION ALL
    SELECT 'area', area, count(*)
    FROM clicks GROUP BY area
), canon AS (
    SELECT dimension, member, CAST(clicks AS BIGINT) AS clicks,
           lower(nfc_normalize(regexp_replace(member, '^\s+|\s+$', '', 'g'))) AS canonical
    FROM counters
)
SELECT dimension, canonical, member, clicks
FROM canon
WHERE (dimension, canonical) IN (
    SELECT dimension, canonical FROM canon GROUP BY dimension, canonical HAVING count(*) > 1
)
