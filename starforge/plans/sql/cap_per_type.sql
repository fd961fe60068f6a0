-- The first 1500 distinct in-fleet reports per snapshot and type.
WITH d AS (
    SELECT DISTINCT ON (ingest_seq) ingest_seq, snapshot_id, flight_id, aircraft_code
    FROM {{filter_fleet}}
)
SELECT ingest_seq, snapshot_id, flight_id, aircraft_code,
       CAST(row_number() OVER (PARTITION BY snapshot_id, aircraft_code ORDER BY ingest_seq) AS INTEGER) AS rank
FROM d
QUALIFY rank <= 1500
