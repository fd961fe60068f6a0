-- Distinct in-fleet reports per snapshot and type.
SELECT snapshot_id, aircraft_code, count(DISTINCT ingest_seq) AS flights
FROM {{filter_fleet}} GROUP BY ALL
