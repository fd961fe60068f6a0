-- The airline lookup with an exactly-empty name as null.
SELECT lookup_seq, iata_code, icao_code, nullif(name, '') AS name, alias FROM airline_codes
