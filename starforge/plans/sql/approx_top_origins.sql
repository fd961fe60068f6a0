-- Origins with at least one percent of their day's clean reports, counted exactly.
WITH r AS (
    SELECT CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day, origin_airport
    FROM {{clean_flights}} WHERE origin_airport IS NOT NULL
),
c AS (SELECT day, origin_airport, count(*) AS reports FROM r GROUP BY ALL),
d AS (SELECT day, sum(reports) AS total FROM c GROUP BY day)
SELECT c.day, c.origin_airport, c.reports
FROM c JOIN d ON d.day = c.day
WHERE c.reports * 100 >= d.total
