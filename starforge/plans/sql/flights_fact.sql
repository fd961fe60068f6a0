-- One row per clean flight with measures and dimension keys.
WITH cf AS {{clean_flights}},
ap AS {{airports_dim}},
dt AS {{datetimes_dim}}
SELECT c.snapshot_id, c.heading, c.altitude, c.ground_speed, c.onground, c.latitude, c.longitude,
       o.id AS origin_airport_id, d.id AS destination_airport_id, c.id AS aircraft_id,
       t.id AS datetimes_id
FROM cf c
LEFT JOIN ap o ON o.snapshot_id = c.snapshot_id AND o.airport_iata = c.origin_airport
LEFT JOIN ap d ON d.snapshot_id = c.snapshot_id AND d.airport_iata = c.destination_airport
LEFT JOIN dt t ON t.snapshot_id = c.snapshot_id AND t.utc = c.time
