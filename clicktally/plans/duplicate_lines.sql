-- Reference SQL (DuckDB) over the access_log table: duplicate lines.
WITH {click_records}
SELECT value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file) AS BIGINT) AS files,
       bool_or(reject_reason IS NULL AND category_id <> 0) AS counted
FROM parsed
GROUP BY value
HAVING count(*) >= 2
