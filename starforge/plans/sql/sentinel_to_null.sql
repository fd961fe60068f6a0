-- The missing marker as null in every string column of the reports.
SELECT ingest_seq, snapshot_id, nullif(flight_id, 'N/A') AS flight_id, heading, altitude,
       ground_speed, nullif(origin_airport, 'N/A') AS origin_airport,
       nullif(destination_airport, 'N/A') AS destination_airport,
       nullif(airline_iata, 'N/A') AS airline_iata, onground, latitude, longitude,
       nullif(aircraft_registration, 'N/A') AS aircraft_registration,
       nullif(aircraft_code, 'N/A') AS aircraft_code, time, received_at
FROM position_reports
