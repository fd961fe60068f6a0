-- Share of clean flights per snapshot with a model.
SELECT snapshot_id, count(*) AS flights, count(aircraft_model) AS with_model,
       count(aircraft_model) / count(*) AS share
FROM {{clean_flights}} GROUP BY snapshot_id
