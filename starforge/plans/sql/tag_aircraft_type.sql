-- In-fleet reports labelled with their requested type.
SELECT ingest_seq, snapshot_id, flight_id, aircraft_code, aircraft_code AS aircraft_type
FROM {{filter_fleet}}
