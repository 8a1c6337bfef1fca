-- Reference SQL (DuckDB) over the access_log table: late file arrivals.
SELECT path, host, opened_at, modified_at,
       CAST(floor(epoch(modified_at) - epoch(opened_at) - 21600) AS BIGINT) AS delay_seconds
FROM log_files
WHERE epoch(modified_at) > epoch(opened_at) + 21600 + 3600
