-- Last known position of every aircraft.
SELECT aircraft_registration, snapshot_id, flight_id, latitude, longitude, altitude, onground, time
FROM {{clean_flights}}
QUALIFY row_number() OVER (PARTITION BY aircraft_registration
                           ORDER BY time IS NULL, time DESC, snapshot_id DESC, ingest_seq DESC) = 1
