-- Reference SQL (DuckDB): how far each consumer group is behind each partition's end.
WITH latest AS (
    SELECT group_id, topic, partition,
           arg_max("offset", (committed_at, "offset")) AS committed
    FROM offset_commits
    GROUP BY group_id, topic, partition
), ends AS (
    SELECT topic, partition, max("offset") + 1 AS log_end
    FROM log_messages
    GROUP BY topic, partition
)
SELECT l.group_id, l.topic, l.partition, l.committed, e.log_end, e.log_end - l.committed AS lag
FROM latest l
LEFT JOIN ends e USING (topic, partition)
