-- Reference SQL (DuckDB) over the access_log table: reject summary.
WITH {click_records}, with_host AS (
    SELECT p.reject_reason, f.host FROM parsed p JOIN log_files f ON f.path = p.file
), totals AS (
    SELECT host, count(*) AS host_lines FROM with_host GROUP BY host
)
SELECT w.host, w.reject_reason, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) AS DOUBLE) / any_value(t.host_lines) AS share
FROM with_host w JOIN totals t USING (host)
WHERE w.reject_reason IS NOT NULL
GROUP BY w.host, w.reject_reason
