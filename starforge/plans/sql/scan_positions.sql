-- Landed reports with every value unchanged.
SELECT ingest_seq, snapshot_id, flight_id, heading, altitude, ground_speed, origin_airport,
       destination_airport, airline_iata, onground, latitude, longitude, aircraft_registration,
       aircraft_code, time, received_at
FROM position_reports
