-- Great-circle distance along each flight's successive clean positions.
WITH p AS (
    SELECT flight_id, latitude, longitude,
           lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
    FROM {{clean_flights}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY flight_id ORDER BY snapshot_id, ingest_seq)
)
SELECT flight_id, count(*) AS points,
       sum(CASE WHEN plat IS NULL THEN 0.0 ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(latitude) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))) END) AS distance_km
FROM p GROUP BY flight_id
