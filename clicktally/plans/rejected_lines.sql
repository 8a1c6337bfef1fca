-- Reference SQL (DuckDB) over the access_log table: rejected lines.
WITH {click_records}
SELECT file, line_no, value, reject_reason
FROM parsed
WHERE reject_reason IS NOT NULL
