-- The airline lookup with empty fields as null.
SELECT lookup_seq, nullif(iata_code, '') AS iata_code, nullif(icao_code, '') AS icao_code,
       nullif(name, '') AS name, nullif(alias, '') AS alias
FROM airline_codes
