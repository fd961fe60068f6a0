-- Per airport code, the first lookup row with all seven attributes present.
SELECT lookup_seq, iata, icao, airport, latitude, longitude, region_name, country_code
FROM airport_codes
WHERE iata IS NOT NULL AND icao IS NOT NULL AND airport IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND region_name IS NOT NULL AND country_code IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY lookup_seq) = 1
