-- Reference SQL (DuckDB) over the access_log table: duplicate log files.
WITH contents AS (
    SELECT file, count(*) AS lines,
           string_agg(CAST(line_no AS VARCHAR) || chr(1) || value, chr(2) ORDER BY line_no, value) AS content
    FROM (SELECT DISTINCT file, line_no, value FROM access_log)
    GROUP BY file
), grouped AS (
    SELECT file, lines, min(file) OVER (PARTITION BY content) AS original FROM contents
)
SELECT file, original, CAST(lines AS BIGINT) AS lines FROM grouped WHERE file <> original
