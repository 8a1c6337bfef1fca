-- Reference SQL (DuckDB): records repeating the previous record of their partition byte for byte.
WITH ordered AS (
    SELECT topic, partition, "offset", value, timestamp,
           lag("offset") OVER w AS previous_offset,
           lag(value) OVER w AS previous_value,
           lag(timestamp) OVER w AS previous_timestamp
    FROM log_messages
    WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")
)
SELECT topic, partition, "offset", previous_offset,
       CAST(floor((epoch_us(timestamp) - epoch_us(previous_timestamp)) / 1000) AS BIGINT) AS delay_ms
FROM ordered
WHERE value IS NOT NULL AND value = previous_value AND previous_offset < "offset"
