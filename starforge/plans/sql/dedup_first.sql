-- The first arriving report of each flight in each snapshot.
SELECT * FROM position_reports
QUALIFY row_number() OVER (PARTITION BY snapshot_id, flight_id ORDER BY ingest_seq) = 1
