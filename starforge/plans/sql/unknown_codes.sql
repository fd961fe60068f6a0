-- Codes used by clean flights that the lookups cannot resolve.
WITH cf AS {{clean_flights}},
k AS {{require_complete}},
airlines AS (
    SELECT 'airline' AS kind, airline_iata AS code, 'absent' AS reason, count(*) AS flights
    FROM cf WHERE airline_iata IS NOT NULL
      AND airline_iata NOT IN (SELECT iata_code FROM airline_codes WHERE iata_code IS NOT NULL)
    GROUP BY ALL
),
used AS (
    SELECT DISTINCT snapshot_id, id, code FROM (
        SELECT snapshot_id, id, origin_airport AS code FROM cf
        UNION ALL SELECT snapshot_id, id, destination_airport FROM cf) WHERE code IS NOT NULL
),
airports AS (
    SELECT 'airport' AS kind, code,
           CASE WHEN code IN (SELECT iata FROM airport_codes WHERE iata IS NOT NULL) THEN 'incomplete' ELSE 'absent' END AS reason,
           count(*) AS flights
    FROM used WHERE code NOT IN (SELECT iata FROM k) GROUP BY ALL
)
SELECT * FROM airlines UNION ALL SELECT * FROM airports
