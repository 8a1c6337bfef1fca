-- Reference SQL (DuckDB) over the access_log table: category clicks.
WITH {click_records}
SELECT file, line_no, ip, event_time, day, path, category_id, referrer, status, area
FROM clicks
