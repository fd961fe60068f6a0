-- The fact joined back to its four dimensions within each snapshot.
WITH f AS {{flights_fact}},
ac AS {{aircrafts_dim}},
al AS {{airlines_dim}},
ap AS {{airports_dim}},
dt AS {{datetimes_dim}}
SELECT f.snapshot_id, f.aircraft_id, f.heading, f.altitude, f.ground_speed, f.onground,
       f.latitude, f.longitude, ac.aircraft_registration, ac.aircraft_model, ac.aircraft_code,
       al.airline_iata, al.airline_name, o.airport_iata AS origin_iata,
       o.airport_name AS origin_name, d.airport_iata AS destination_iata,
       d.airport_name AS destination_name, dt.utc
FROM f
LEFT JOIN ac ON ac.snapshot_id = f.snapshot_id AND ac.id = f.aircraft_id
LEFT JOIN al ON al.snapshot_id = f.snapshot_id AND al.id = ac.airline_id
LEFT JOIN ap o ON o.snapshot_id = f.snapshot_id AND o.id = f.origin_airport_id
LEFT JOIN ap d ON d.snapshot_id = f.snapshot_id AND d.id = f.destination_airport_id
LEFT JOIN dt ON dt.snapshot_id = f.snapshot_id AND dt.id = f.datetimes_id
