-- Complete lookup attributes of every origin and destination code.
WITH cf AS {{clean_flights}},
k AS {{require_complete}},
codes AS (
    SELECT DISTINCT 'origin' AS role, origin_airport AS code FROM cf WHERE origin_airport IS NOT NULL
    UNION
    SELECT DISTINCT 'destination', destination_airport FROM cf WHERE destination_airport IS NOT NULL
)
SELECT c.role, c.code AS airport_iata, k.airport AS airport_name, k.icao AS airport_icao,
       k.latitude AS airport_latitude, k.longitude AS airport_longitude,
       k.region_name AS airport_region_name, k.country_code AS airport_country_code
FROM codes c JOIN k ON k.iata = c.code
