-- Clean flights per airline and snapshot with the dimension's name.
WITH cf AS {{clean_flights}},
al AS {{airlines_dim}}
SELECT c.snapshot_id, c.airline_iata, a.airline_name, count(*) AS flights
FROM cf c LEFT JOIN al a ON a.snapshot_id = c.snapshot_id AND a.airline_iata = c.airline_iata
WHERE c.airline_iata IS NOT NULL
GROUP BY ALL
