-- Reference SQL (DuckDB) over the access_log table: category audience overlap.
WITH {click_records}, audience AS (
    SELECT DISTINCT category_id, ip FROM clicks
), sizes AS (
    SELECT category_id, count(*) AS visitors FROM audience GROUP BY category_id
), common AS (
    SELECT a.category_id, b.category_id AS other_category_id, count(*) AS common_visitors
    FROM audience a JOIN audience b ON a.ip = b.ip AND a.category_id < b.category_id
    GROUP BY ALL
)
SELECT c.category_id, c.other_category_id, a.visitors, b.visitors AS other_visitors, c.common_visitors,
       CAST(c.common_visitors AS DOUBLE) / (a.visitors + b.visitors - c.common_visitors) AS similarity
FROM common c
JOIN sizes a ON a.category_id = c.category_id
JOIN sizes b ON b.category_id = c.other_category_id
