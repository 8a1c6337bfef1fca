-- Reference SQL (DuckDB): commits that moved a group's position backwards.
WITH distinct_commits AS (
    SELECT DISTINCT * FROM offset_commits
), ordered AS (
    SELECT group_id, topic, partition, committed_at, "offset",
           lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, "offset") AS previous_offset
    FROM distinct_commits
)
SELECT group_id, topic, partition, committed_at, "offset", previous_offset
FROM ordered
WHERE "offset" < previous_offset
