-- Airline codes flown per snapshot, named from the first lookup row.
WITH cf AS {{clean_flights}},
codes AS (
    SELECT snapshot_id, airline_iata, min(ingest_seq) AS first_seq
    FROM cf WHERE airline_iata IS NOT NULL GROUP BY ALL
),
names AS (
    SELECT iata_code, nullif(name, '') AS airline_name FROM airline_codes
    WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY lookup_seq) = 1
)
SELECT c.snapshot_id,
       CAST(row_number() OVER (PARTITION BY c.snapshot_id ORDER BY c.first_seq) - 1 AS BIGINT) AS id,
       c.airline_iata, n.airline_name
FROM codes c LEFT JOIN names n ON n.iata_code = c.airline_iata
