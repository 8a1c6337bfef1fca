-- Reference SQL (DuckDB) over the access_log table: visitor retention.
WITH {click_records}, seen AS (
    SELECT DISTINCT ip, day FROM clicks WHERE day BETWEEN DATE '2025-12-18' AND DATE '2026-01-14'
), since AS (
    SELECT min(day) OVER (PARTITION BY ip) AS first_day, day FROM seen
), counted AS (
    SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS visitors FROM since GROUP BY ALL
)
SELECT first_day, days_after, visitors,
       CAST(visitors AS DOUBLE) / max(visitors) FILTER (WHERE days_after = 0) OVER (PARTITION BY first_day) AS share
FROM counted
