-- Take-offs and landings between a flight's successive snapshots.
WITH p AS (
    SELECT flight_id, snapshot_id, onground,
           lag(onground) OVER (PARTITION BY flight_id ORDER BY snapshot_id, ingest_seq) AS prev
    FROM {{clean_flights}} WHERE onground IN (0, 1)
)
SELECT flight_id, snapshot_id,
       CASE WHEN prev = 1 AND onground = 0 THEN 'takeoff' ELSE 'landing' END AS event
FROM p WHERE (prev = 1 AND onground = 0) OR (prev = 0 AND onground = 1)
