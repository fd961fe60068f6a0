-- Successive fixes of one flight implying more than 1200 km/h.
WITH p AS (
    SELECT ingest_seq, flight_id, snapshot_id, time, latitude, longitude,
           lag(time) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM {{clean_flights}}
    WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY flight_id ORDER BY time, snapshot_id, ingest_seq)
),
k AS (
    SELECT ingest_seq, flight_id, snapshot_id,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(latitude) - radians(plat)) / 2), 2)
               + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))) AS km,
           time - pt AS seconds
    FROM p WHERE pt IS NOT NULL AND time > pt
)
SELECT ingest_seq, flight_id, snapshot_id, km, seconds, km / (seconds / 3600.0) AS kmh
FROM k WHERE km / (seconds / 3600.0) > 1200
