-- Distance and time left for airborne clean reports with a known destination.
WITH left_over AS (
    SELECT f.*, 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(f.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(f.latitude)) * pow(sin((radians(f.longitude) - radians(a.longitude)) / 2), 2)))) AS remaining_km
    FROM {{clean_flights}} f JOIN {{require_complete}} a ON a.iata = f.destination_airport
    WHERE f.onground = 0 AND f.ground_speed > 0 AND f.time IS NOT NULL AND f.latitude IS NOT NULL
      AND f.longitude IS NOT NULL AND NOT isnan(f.latitude) AND NOT isnan(f.longitude)
)
SELECT ingest_seq, snapshot_id, flight_id, destination_airport, remaining_km,
       remaining_km / (ground_speed * 1.852::DOUBLE) * 3600 AS remaining_s,
       make_timestamp((time + CAST(round(remaining_s) AS BIGINT)) * 1000000) AS eta
FROM left_over
