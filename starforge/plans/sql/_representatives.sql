-- Per snapshot and registration, the clean flight with the lowest ingest_seq.
SELECT snapshot_id, aircraft_registration, airline_iata, aircraft_code, aircraft_model
FROM {{clean_flights}}
QUALIFY row_number() OVER (PARTITION BY snapshot_id, aircraft_registration ORDER BY ingest_seq) = 1
