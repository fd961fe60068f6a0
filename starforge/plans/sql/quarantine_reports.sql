-- Distinct reports the clean step drops, with the first reason that applies.
WITH r AS (SELECT DISTINCT ON (ingest_seq) * FROM {{sentinel_to_null}}),
f AS (
    SELECT *, aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145') AS in_fleet
    FROM r
),
firsts AS (
    SELECT snapshot_id, flight_id, min(ingest_seq) AS first_seq FROM f WHERE in_fleet GROUP BY ALL
),
tagged AS (
    SELECT f.ingest_seq, f.snapshot_id, f.flight_id,
           CASE WHEN f.in_fleet IS NOT TRUE THEN 'out_of_fleet'
                WHEN f.ingest_seq > x.first_seq THEN 'duplicate_flight'
                WHEN f.aircraft_registration IS NULL THEN 'missing_registration' END AS reason
    FROM f LEFT JOIN firsts x
      ON x.snapshot_id = f.snapshot_id AND x.flight_id IS NOT DISTINCT FROM f.flight_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
