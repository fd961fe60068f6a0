-- Successive flights of each aircraft.
WITH flights AS (
    SELECT aircraft_registration, flight_id, min(snapshot_id) AS first_label, max(snapshot_id) AS last_label,
           arg_min(origin_airport, snapshot_id) FILTER (WHERE origin_airport IS NOT NULL) AS origin,
           arg_max(destination_airport, snapshot_id) FILTER (WHERE destination_airport IS NOT NULL) AS destination
    FROM {{clean_flights}} WHERE aircraft_registration != '' GROUP BY ALL
),
chained AS (
    SELECT *, lead(flight_id) OVER w AS next_flight_id, lead(origin) OVER w AS next_origin,
           lead(first_label) OVER w AS next_label
    FROM flights WINDOW w AS (PARTITION BY aircraft_registration ORDER BY first_label, flight_id)
)
SELECT aircraft_registration, flight_id, next_flight_id, destination AS destination_airport,
       next_origin AS next_origin_airport,
       date_diff('minute', strptime(last_label, '%Y%m%dT%H%M'), strptime(next_label, '%Y%m%dT%H%M')) AS gap_minutes,
       destination = next_origin AS connected
FROM chained WHERE next_label IS NOT NULL
