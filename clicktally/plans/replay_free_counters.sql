-- Reference SQL (DuckDB) over the access_log table: counters without replayed lines.
WITH {click_records}, contents AS (
    SELECT file, list((line_no, value) ORDER BY line_no, value) AS content FROM access_log GROUP BY file
), copies AS (
    SELECT file FROM (SELECT file, min(file) OVER (PARTITION BY content) AS original FROM contents) WHERE file <> original
), repeats AS (
    SELECT file, line_no, coalesce(value = lag(value) OVER (PARTITION BY file ORDER BY line_no), FALSE) AS repeated
    FROM access_log
), marked AS (
    SELECT c.*, r.repeated OR c.file IN (SELECT file FROM copies) AS replayed
    FROM clicks c JOIN repeats r ON c.file = r.file AND c.line_no = r.line_no
), members AS (
    SELECT 'category' AS dimension, day, CAST(category_id AS VARCHAR) AS member, replayed FROM marked
    UNION ALL
    SELECT 'referrer', day, referrer_host, replayed FROM marked WHERE referrer_host IS NOT NULL
    UNION ALL
    SELECT 'area', day, area, replayed FROM marked
)
SELECT dimension, day, member, count(*) FILTER (WHERE NOT replayed) AS clicks, count(*) AS counted
FROM members GROUP BY dimension, day, member
