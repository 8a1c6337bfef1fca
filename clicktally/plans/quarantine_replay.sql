-- Reference SQL (DuckDB) over the access_log table: daily counters with the clicks of rejected lines read by looser rules.
WITH {click_records}, loose AS (
    SELECT string_split(value, chr(9)) AS f FROM parsed WHERE reject_reason IS NOT NULL
), pieces_again AS (
    SELECT f[4] AS referrer, f[5] AS status_text, f[6] AS area, string_split(rtrim(f[3], ' '), ' ')[2] AS path,
           regexp_extract(f[2], '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})($|[^0-9])',
                          ['y', 'm', 'd', 'h', 'n', 's']) AS t
    FROM loose WHERE len(f) >= 6
), recovered AS (
    SELECT CAST(try_strptime(concat_ws('-', t.y, t.m, t.d) || ' ' || concat_ws(':', t.h, t.n, t.s), '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
           TRY_CAST(regexp_extract(path, '^/www/([+-]?[0-9]+)($|[/?])', 1) AS INTEGER) AS category_id, referrer, area,
           CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN TRY_CAST(status_text AS INTEGER) END AS status
    FROM pieces_again
), every_click AS (
    SELECT day, category_id, referrer_host, area, 0 AS won FROM clicks
    UNION ALL
    SELECT day, category_id, CASE WHEN length(referrer) <= 5 THEN 'NoneRefer' ELSE string_split(rtrim(referrer, '/'), '/')[3] END, area, 1
    FROM recovered WHERE day IS NOT NULL AND category_id <> 0 AND status IS NOT NULL
), members AS (
    SELECT 'category' AS dimension, day, CAST(category_id AS VARCHAR) AS member, won FROM every_click
    UNION ALL
    SELECT 'referrer', day, referrer_host, won FROM every_click WHERE referrer_host IS NOT NULL
    UNION ALL
    SELECT 'area', day, area, won FROM every_click
)
SELECT dimension, day, member, count(*) AS clicks, CAST(sum(won) AS BIGINT) AS recovered
FROM members GROUP BY dimension, day, member
