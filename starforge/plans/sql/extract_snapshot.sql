-- Distinct in-fleet reports, markers nulled, enriched and tagged.
WITH r AS (SELECT DISTINCT ON (ingest_seq) * FROM {{sentinel_to_null}}
           WHERE aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')),
d AS (
    SELECT snapshot_id, flight_id, nullif(aircraft_model, 'N/A') AS aircraft_model,
           nullif(aircraft_country_id, 'N/A') AS aircraft_country_id
    FROM flight_details
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY ingest_seq) = 1
)
SELECT r.snapshot_id, r.ingest_seq, r.flight_id, r.heading, r.altitude, r.ground_speed,
       r.origin_airport, r.destination_airport, r.airline_iata, r.onground, r.latitude,
       r.longitude, r.aircraft_registration, d.aircraft_model, r.aircraft_code,
       d.aircraft_country_id, r.aircraft_code AS aircraft_type, r.time
FROM r LEFT JOIN d ON d.snapshot_id = r.snapshot_id AND d.flight_id = r.flight_id
