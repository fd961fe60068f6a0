-- Clean flights inside each named box per snapshot.
SELECT c.snapshot_id, z.zone_name, count(*) AS flights
FROM {{clean_flights}} c JOIN zones z
  ON c.latitude BETWEEN z.br_y AND z.tl_y AND c.longitude BETWEEN z.tl_x AND z.br_x
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
GROUP BY ALL
