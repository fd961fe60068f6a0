-- Distinct fleet flights per snapshot and type.
SELECT snapshot_id, aircraft_code, count(DISTINCT flight_id) AS flights
FROM {{filter_fleet}} GROUP BY ALL
