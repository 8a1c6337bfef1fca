-- Reference SQL (DuckDB) over the access_log table: hours with far more clicks than in the week before.
WITH {click_records}, contents AS (
    SELECT file, list((line_no, value) ORDER BY line_no, value) AS content FROM access_log GROUP BY file
), copies AS (
    SELECT file FROM (SELECT file, min(file) OVER (PARTITION BY content) AS original FROM contents) WHERE file <> original
), repeats AS (
    SELECT file, line_no, coalesce(value = lag(value) OVER (PARTITION BY file ORDER BY line_no), FALSE) AS repeated
    FROM access_log
), hourly AS (
    SELECT date_trunc('hour', c.event_time) AS hour, c.category_id, count(*) AS clicks
    FROM clicks c JOIN repeats r ON c.file = r.file AND c.line_no = r.line_no
    WHERE NOT r.repeated AND c.file NOT IN (SELECT file FROM copies) AND c.day BETWEEN '2025-12-18' AND '2026-01-14'
    GROUP BY ALL
), weeks AS (
    SELECT h.hour, h.category_id, h.clicks, median(coalesce(b.clicks, 0)) AS usual
    FROM hourly h CROSS JOIN range(1, 8) AS d(days)
    LEFT JOIN hourly b ON b.category_id = h.category_id AND b.hour = h.hour - to_days(CAST(d.days AS INTEGER))
    WHERE h.hour >= TIMESTAMP '2025-12-25 00:00:00'
    GROUP BY ALL
)
SELECT hour, category_id, clicks, CAST(usual AS BIGINT) AS usual
FROM weeks WHERE clicks >= 5 AND clicks > usual + 3 * sqrt(usual)
