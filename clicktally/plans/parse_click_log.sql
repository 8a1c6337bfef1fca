-- Reference SQL (DuckDB) over the access_log table: parse click log.
WITH {click_records}
SELECT file, line_no, value, ip, event_time, day, path, category_id, referrer, status, area, reject_reason
FROM parsed
