-- Top ten airports per UTC day by distinct departing plus arriving flights.
WITH cf AS (SELECT *, CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day FROM {{clean_flights}}),
dep AS (SELECT day, origin_airport AS airport_iata, count(DISTINCT flight_id) AS departures
        FROM cf WHERE origin_airport IS NOT NULL GROUP BY ALL),
arr AS (SELECT day, destination_airport AS airport_iata, count(DISTINCT flight_id) AS arrivals
        FROM cf WHERE destination_airport IS NOT NULL GROUP BY ALL),
t AS (
    SELECT coalesce(dep.day, arr.day) AS day, coalesce(dep.airport_iata, arr.airport_iata) AS airport_iata,
           coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
           coalesce(departures, 0) + coalesce(arrivals, 0) AS total
    FROM dep FULL JOIN arr ON dep.day = arr.day AND dep.airport_iata = arr.airport_iata
)
SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY total DESC) AS INTEGER) AS rank
FROM t QUALIFY rank <= 10
