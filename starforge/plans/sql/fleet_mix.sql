-- Distinct aircraft and flights per airline and type.
SELECT airline_iata, aircraft_code, count(DISTINCT aircraft_registration) AS aircraft,
       count(DISTINCT flight_id) AS flights
FROM {{clean_flights}} WHERE airline_iata IS NOT NULL GROUP BY ALL
