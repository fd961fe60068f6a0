-- Flights and airborne half-hour slots per aircraft and day.
SELECT aircraft_registration, CAST(strptime(substr(snapshot_id, 1, 8), '%Y%m%d') AS DATE) AS day,
       count(DISTINCT flight_id) AS flights,
       count(DISTINCT snapshot_id) FILTER (WHERE onground = 0) AS airborne_snapshots,
       30 * count(DISTINCT snapshot_id) FILTER (WHERE onground = 0) AS airborne_minutes
FROM {{clean_flights}} GROUP BY ALL
