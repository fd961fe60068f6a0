-- When each airline was first and last seen.
WITH names AS (
    SELECT iata_code, nullif(name, '') AS airline_name FROM airline_codes WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY lookup_seq) = 1
)
SELECT c.airline_iata, n.airline_name, min(c.snapshot_id) AS first_seen,
       max(c.snapshot_id) AS last_seen, count(DISTINCT c.snapshot_id) AS snapshots
FROM {{clean_flights}} c LEFT JOIN names n ON n.iata_code = c.airline_iata
WHERE c.airline_iata IS NOT NULL GROUP BY ALL
