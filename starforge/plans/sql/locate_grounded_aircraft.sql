-- The airport nearest to every clean report from the ground, by comparing all of them.
SELECT f.ingest_seq, f.snapshot_id, f.flight_id, a.iata AS airport_iata,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(f.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(f.latitude)) * pow(sin((radians(f.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km,
       CASE WHEN a.iata = f.origin_airport THEN 'origin'
            WHEN a.iata = f.destination_airport THEN 'destination' END AS reported_as
FROM {{clean_flights}} f, {{require_complete}} a
WHERE f.onground = 1 AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
  AND NOT isnan(f.latitude) AND NOT isnan(f.longitude)
QUALIFY row_number() OVER (PARTITION BY f.ingest_seq ORDER BY distance_km, a.iata) = 1
