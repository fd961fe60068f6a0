-- Runs of consecutive half-hourly snapshots per flight.
WITH s AS (
    SELECT *, CAST(epoch(strptime(snapshot_id, '%Y%m%dT%H%M')) AS BIGINT) // 1800 AS slot
    FROM {{clean_flights}}
),
i AS (SELECT *, slot - row_number() OVER (PARTITION BY flight_id ORDER BY slot) AS island FROM s),
t AS (
    SELECT flight_id, island, min(slot) AS start, arg_min(snapshot_id, slot) AS first_snapshot,
           arg_max(snapshot_id, slot) AS last_snapshot, count(*) AS snapshots,
           arg_min(origin_airport, slot) FILTER (WHERE origin_airport IS NOT NULL) AS origin_airport,
           arg_max(destination_airport, slot) FILTER (WHERE destination_airport IS NOT NULL) AS destination_airport
    FROM i GROUP BY flight_id, island
)
SELECT flight_id, CAST(row_number() OVER (PARTITION BY flight_id ORDER BY start) AS INTEGER) AS track_no,
       first_snapshot, last_snapshot, snapshots, origin_airport, destination_airport
FROM t
