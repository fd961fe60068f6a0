-- Airlines (all codes requested) that aircraft rows still reference.
WITH al AS {{airlines_dim}}, ac AS {{aircrafts_dim}}
SELECT al.snapshot_id, al.id, al.airline_iata, count(*) AS references
FROM al JOIN ac ON ac.snapshot_id = al.snapshot_id AND ac.airline_id = al.id
GROUP BY ALL
