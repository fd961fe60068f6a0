-- The airport lookup with empty strings and NaN coordinates as null.
SELECT lookup_seq, nullif(iata, '') AS iata, nullif(icao, '') AS icao,
       nullif(airport, '') AS airport,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       nullif(region_name, '') AS region_name, nullif(country_code, '') AS country_code
FROM airport_codes
