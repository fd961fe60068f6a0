-- The shared clean snapshot: first in-fleet report per flight and snapshot,
-- kept only with a registration, numbered per snapshot in arrival order,
-- enriched with the flight's first detail result.
WITH fleet AS (
    SELECT ingest_seq, snapshot_id, nullif(flight_id, 'N/A') AS flight_id, heading, altitude,
           ground_speed, nullif(origin_airport, 'N/A') AS origin_airport,
           nullif(destination_airport, 'N/A') AS destination_airport,
           nullif(airline_iata, 'N/A') AS airline_iata, onground, latitude, longitude,
           nullif(aircraft_registration, 'N/A') AS aircraft_registration, aircraft_code, time
    FROM position_reports
    WHERE aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
),
firsts AS (
    SELECT * FROM fleet
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY ingest_seq) = 1
),
details AS (
    SELECT snapshot_id, flight_id, nullif(aircraft_model, 'N/A') AS aircraft_model,
           nullif(aircraft_country_id, 'N/A') AS aircraft_country_id
    FROM flight_details
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY ingest_seq) = 1
)
SELECT f.snapshot_id,
       CAST(row_number() OVER (PARTITION BY f.snapshot_id ORDER BY f.ingest_seq) - 1 AS BIGINT) AS id,
       f.ingest_seq, f.flight_id, f.heading, f.altitude, f.ground_speed, f.origin_airport,
       f.destination_airport, f.airline_iata, f.onground, f.latitude, f.longitude,
       f.aircraft_registration, d.aircraft_model, f.aircraft_code, d.aircraft_country_id, f.time
FROM firsts f
LEFT JOIN details d ON d.snapshot_id = f.snapshot_id AND d.flight_id = f.flight_id
WHERE f.aircraft_registration IS NOT NULL
