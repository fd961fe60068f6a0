-- Distinct flights and aircraft by airline and day, per day and overall.
WITH cf AS (
    SELECT *, CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day
    FROM {{clean_flights}} WHERE airline_iata IS NOT NULL
)
SELECT CASE grouping(day, airline_iata) WHEN 0 THEN 'airline_day' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, airline_iata, count(DISTINCT flight_id) AS flights,
       count(DISTINCT aircraft_registration) AS aircraft
FROM cf GROUP BY ROLLUP (day, airline_iata)
