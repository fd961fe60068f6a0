-- Strings longer than their declared width, in characters.
WITH ac AS {{conform_aircrafts_dim}}, ap AS {{airports_dim}}, al AS {{conform_airlines_dim}}
SELECT 'conform_aircrafts_dim' AS table_name, 'length' AS rule, 'aircraft_registration' AS column_name, count(*) FILTER (WHERE length(aircraft_registration) > 128) AS violations FROM ac
UNION ALL SELECT 'conform_aircrafts_dim', 'length', 'aircraft_model', count(*) FILTER (WHERE length(aircraft_model) > 128) FROM ac
UNION ALL SELECT 'conform_aircrafts_dim', 'length', 'aircraft_code', count(*) FILTER (WHERE length(aircraft_code) > 6) FROM ac
UNION ALL SELECT 'conform_aircrafts_dim', 'length', 'aircraft_country_id', count(*) FILTER (WHERE length(aircraft_country_id) > 2) FROM ac
UNION ALL SELECT 'airports_dim', 'length', 'airport_name', count(*) FILTER (WHERE length(airport_name) > 128) FROM ap
UNION ALL SELECT 'airports_dim', 'length', 'airport_iata', count(*) FILTER (WHERE length(airport_iata) > 3) FROM ap
UNION ALL SELECT 'airports_dim', 'length', 'airport_icao', count(*) FILTER (WHERE length(airport_icao) > 4) FROM ap
UNION ALL SELECT 'airports_dim', 'length', 'airport_region_name', count(*) FILTER (WHERE length(airport_region_name) > 128) FROM ap
UNION ALL SELECT 'airports_dim', 'length', 'airport_country_code', count(*) FILTER (WHERE length(airport_country_code) > 2) FROM ap
UNION ALL SELECT 'conform_airlines_dim', 'length', 'airline_iata', count(*) FILTER (WHERE length(airline_iata) > 2) FROM al
UNION ALL SELECT 'conform_airlines_dim', 'length', 'airline_name', count(*) FILTER (WHERE length(airline_name) > 128) FROM al
UNION ALL SELECT 'conform_airlines_dim', 'length', 'airline_country', count(*) FILTER (WHERE length(airline_country) > 128) FROM al
