-- Reference SQL (DuckDB): records whose value is missing or not well-formed UTF-8.
SELECT topic, partition, "offset",
       CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS sender,
       CASE WHEN value IS NULL THEN 'null' ELSE 'invalid_utf8' END AS problem
FROM log_messages
WHERE value IS NULL OR TRY(decode(value)) IS NULL
