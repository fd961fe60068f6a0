-- A version per run of unchanged (airline, type) in each aircraft's snapshots.
WITH r AS {{_representatives}},
p AS (
    SELECT *, row_number() OVER w = 1 AS first,
           (airline_iata IS DISTINCT FROM lag(airline_iata) OVER w)
           OR (aircraft_code IS DISTINCT FROM lag(aircraft_code) OVER w) AS changed
    FROM r WINDOW w AS (PARTITION BY aircraft_registration ORDER BY snapshot_id)
),
s AS (SELECT * FROM p WHERE first OR changed)
SELECT aircraft_registration, snapshot_id AS valid_from,
       lead(snapshot_id) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_id) AS valid_to,
       airline_iata, aircraft_code,
       lead(snapshot_id) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_id) IS NULL AS is_current
FROM s
