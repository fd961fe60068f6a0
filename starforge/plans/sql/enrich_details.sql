-- Every distinct report with its flight's first detail result.
WITH r AS (SELECT DISTINCT ON (ingest_seq) ingest_seq, snapshot_id, flight_id FROM position_reports),
d AS (
    SELECT snapshot_id, flight_id, nullif(aircraft_model, 'N/A') AS aircraft_model,
           nullif(aircraft_country_id, 'N/A') AS aircraft_country_id
    FROM flight_details
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY ingest_seq) = 1
)
SELECT r.ingest_seq, r.snapshot_id, r.flight_id, d.aircraft_model, d.aircraft_country_id
FROM r LEFT JOIN d ON d.snapshot_id = r.snapshot_id AND d.flight_id = r.flight_id
