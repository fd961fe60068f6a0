-- Distinct flights per directed route and UTC day.
SELECT CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day, origin_airport,
       destination_airport, count(DISTINCT flight_id) AS flights
FROM {{clean_flights}}
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY ALL
