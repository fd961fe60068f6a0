-- One row per clean flight with the key of its airline in the same snapshot.
WITH cf AS {{clean_flights}},
al AS {{airlines_dim}}
SELECT c.snapshot_id, c.id, c.aircraft_registration, c.aircraft_model, c.aircraft_code,
       a.id AS airline_id
FROM cf c LEFT JOIN al a ON a.snapshot_id = c.snapshot_id AND a.airline_iata = c.airline_iata
