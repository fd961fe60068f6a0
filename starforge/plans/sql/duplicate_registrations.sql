-- Registrations on several clean flights of one snapshot.
SELECT snapshot_id, aircraft_registration, count(*) AS flights,
       list_sort(list(flight_id)) AS flight_ids
FROM {{clean_flights}} GROUP BY ALL HAVING count(*) >= 2
