-- The aircraft registry after merging every snapshot.
WITH r AS {{_representatives}}
SELECT aircraft_registration, min(snapshot_id) AS first_seen, max(snapshot_id) AS last_seen,
       count(DISTINCT snapshot_id) AS snapshots,
       arg_max({'a': airline_iata, 'c': aircraft_code}, snapshot_id).a AS airline_iata,
       arg_max({'a': airline_iata, 'c': aircraft_code}, snapshot_id).c AS aircraft_code,
       arg_max(aircraft_model, snapshot_id) FILTER (WHERE aircraft_model IS NOT NULL) AS aircraft_model
FROM r GROUP BY aircraft_registration
