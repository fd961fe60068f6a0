-- Airline codes of in-fleet reports with their lookup name.
WITH codes AS (
    SELECT DISTINCT airline_iata FROM {{sentinel_to_null}}
    WHERE aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
      AND airline_iata IS NOT NULL
),
names AS (
    SELECT iata_code, nullif(name, '') AS airline_name FROM airline_codes
    WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY lookup_seq) = 1
)
SELECT c.airline_iata, n.airline_name, n.iata_code IS NOT NULL AS known
FROM codes c LEFT JOIN names n ON n.iata_code = c.airline_iata
