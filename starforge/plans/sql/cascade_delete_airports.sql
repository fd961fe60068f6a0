-- Surviving facts after deleting every code that is airport 0 in some snapshot.
WITH ap AS {{airports_dim}}, f AS {{flights_fact}},
codes AS (SELECT DISTINCT airport_iata FROM ap WHERE id = 0),
gone AS (SELECT snapshot_id, id FROM ap WHERE airport_iata IN (SELECT airport_iata FROM codes))
SELECT snapshot_id, aircraft_id, origin_airport_id, destination_airport_id, datetimes_id
FROM f
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.snapshot_id = f.snapshot_id AND g.id = f.origin_airport_id)
  AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.snapshot_id = f.snapshot_id AND g.id = f.destination_airport_id)
