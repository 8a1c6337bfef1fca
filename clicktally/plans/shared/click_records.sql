-- The line rules, restated independently of the Spark code: every line parsed, and those that are clicks.
pieces AS (
    SELECT file, line_no, value,
           string_split(rtrim(value, chr(9)), chr(9)) AS f
    FROM access_log
), fields AS (
    SELECT file, line_no, value,
           coalesce(len(f), 0) AS n_fields,
           f[1] AS ip_text, f[2] AS time_text, f[4] AS referrer_text,
           f[5] AS status_text, f[6] AS area_text,
           string_split(rtrim(f[3], ' '), ' ')[2] AS path_text
    FROM pieces
), typed AS (
    SELECT *,
           CASE WHEN path_text IS NULL THEN NULL
                WHEN NOT starts_with(path_text, '/www/') THEN 0
                WHEN regexp_full_match(split_part(substr(path_text, 6), '/', 1), '[+-]?[0-9]+')
                    THEN TRY_CAST(split_part(substr(path_text, 6), '/', 1) AS INTEGER)
           END AS category_value,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS time_value,
           CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+')
                THEN TRY_CAST(status_text AS INTEGER) END AS status_value
    FROM fields
), checked AS (
    SELECT *,
           CASE WHEN n_fields < 6 THEN 'field_count'
                WHEN path_text IS NULL THEN 'request'
                WHEN category_value IS NULL THEN 'category'
                WHEN time_value IS NULL THEN 'time'
                WHEN status_value IS NULL THEN 'status'
           END AS reject_reason
    FROM typed
), parsed AS (
    SELECT file, line_no, value,
           CASE WHEN reject_reason IS NULL THEN ip_text END AS ip,
           CASE WHEN reject_reason IS NULL THEN time_value END AS event_time,
           CASE WHEN reject_reason IS NULL THEN CAST(time_value AS DATE) END AS day,
           CASE WHEN reject_reason IS NULL THEN path_text END AS path,
           CASE WHEN reject_reason IS NULL THEN category_value END AS category_id,
           CASE WHEN reject_reason IS NULL THEN referrer_text END AS referrer,
           CASE WHEN reject_reason IS NULL THEN status_value END AS status,
           CASE WHEN reject_reason IS NULL THEN area_text END AS area,
           reject_reason
    FROM checked
), clicks AS (
    SELECT file, line_no, ip, event_time, day, path, category_id, referrer, status, area,
           CASE WHEN length(referrer) <= 5 THEN 'NoneRefer'
                ELSE string_split(rtrim(referrer, '/'), '/')[3] END AS referrer_host
    FROM parsed
    WHERE reject_reason IS NULL AND category_id <> 0
)
