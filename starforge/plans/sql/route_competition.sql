-- Pairs of airlines with common routes.
WITH routes AS (
    SELECT DISTINCT airline_iata, origin_airport, destination_airport FROM {{clean_flights}}
    WHERE airline_iata IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
),
sizes AS (SELECT airline_iata, count(*) AS n FROM routes GROUP BY airline_iata)
SELECT a.airline_iata AS airline_a, b.airline_iata AS airline_b, any_value(x.n) AS routes_a,
       any_value(y.n) AS routes_b, count(*) AS shared_routes,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS overlap
FROM routes a
JOIN routes b ON a.origin_airport = b.origin_airport AND a.destination_airport = b.destination_airport
     AND a.airline_iata < b.airline_iata
JOIN sizes x ON x.airline_iata = a.airline_iata
JOIN sizes y ON y.airline_iata = b.airline_iata
GROUP BY ALL
