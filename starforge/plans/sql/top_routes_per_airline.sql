-- Each airline's three busiest routes by distinct flights.
WITH r AS (
    SELECT airline_iata, origin_airport, destination_airport, count(DISTINCT flight_id) AS flights
    FROM {{clean_flights}}
    WHERE airline_iata IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL
)
SELECT airline_iata,
       CAST(row_number() OVER (PARTITION BY airline_iata ORDER BY flights DESC, origin_airport, destination_airport) AS INTEGER) AS rank,
       origin_airport, destination_airport, flights
FROM r QUALIFY rank <= 3
