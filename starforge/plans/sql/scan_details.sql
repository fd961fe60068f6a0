-- Flight details with the missing marker as null in the two detail fields.
SELECT ingest_seq, snapshot_id, flight_id, nullif(aircraft_model, 'N/A') AS aircraft_model,
       nullif(aircraft_country_id, 'N/A') AS aircraft_country_id, fetched_at
FROM flight_details
