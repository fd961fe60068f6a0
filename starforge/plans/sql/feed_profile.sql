-- What each column of the feed holds per day, counted column by column.
WITH reports AS (
    SELECT DISTINCT ON (ingest_seq) *, strptime(snapshot_id[:8], '%Y%m%d')::DATE AS day FROM position_reports
),
details AS (
    SELECT DISTINCT ON (ingest_seq) *, strptime(snapshot_id[:8], '%Y%m%d')::DATE AS day FROM flight_details
)
SELECT 'position_reports' AS table_name, day, 'flight_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE flight_id IS NULL) AS nulls,
       count(*) FILTER (WHERE flight_id = 'N/A') AS markers, count(*) FILTER (WHERE flight_id = '') AS empties, count(*) FILTER (WHERE NOT (flight_id IS NULL OR flight_id IN ('N/A', ''))) AS present,
       count(DISTINCT flight_id) FILTER (WHERE NOT (flight_id IS NULL OR flight_id IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'heading' AS column_name, count(*) AS rows, count(*) FILTER (WHERE heading IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (heading IS NULL OR false)) AS present,
       count(DISTINCT heading) FILTER (WHERE NOT (heading IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'altitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE altitude IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (altitude IS NULL OR false)) AS present,
       count(DISTINCT altitude) FILTER (WHERE NOT (altitude IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'ground_speed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ground_speed IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (ground_speed IS NULL OR false)) AS present,
       count(DISTINCT ground_speed) FILTER (WHERE NOT (ground_speed IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'origin_airport' AS column_name, count(*) AS rows, count(*) FILTER (WHERE origin_airport IS NULL) AS nulls,
       count(*) FILTER (WHERE origin_airport = 'N/A') AS markers, count(*) FILTER (WHERE origin_airport = '') AS empties, count(*) FILTER (WHERE NOT (origin_airport IS NULL OR origin_airport IN ('N/A', ''))) AS present,
       count(DISTINCT origin_airport) FILTER (WHERE NOT (origin_airport IS NULL OR origin_airport IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'destination_airport' AS column_name, count(*) AS rows, count(*) FILTER (WHERE destination_airport IS NULL) AS nulls,
       count(*) FILTER (WHERE destination_airport = 'N/A') AS markers, count(*) FILTER (WHERE destination_airport = '') AS empties, count(*) FILTER (WHERE NOT (destination_airport IS NULL OR destination_airport IN ('N/A', ''))) AS present,
       count(DISTINCT destination_airport) FILTER (WHERE NOT (destination_airport IS NULL OR destination_airport IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'airline_iata' AS column_name, count(*) AS rows, count(*) FILTER (WHERE airline_iata IS NULL) AS nulls,
       count(*) FILTER (WHERE airline_iata = 'N/A') AS markers, count(*) FILTER (WHERE airline_iata = '') AS empties, count(*) FILTER (WHERE NOT (airline_iata IS NULL OR airline_iata IN ('N/A', ''))) AS present,
       count(DISTINCT airline_iata) FILTER (WHERE NOT (airline_iata IS NULL OR airline_iata IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'onground' AS column_name, count(*) AS rows, count(*) FILTER (WHERE onground IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (onground IS NULL OR false)) AS present,
       count(DISTINCT onground) FILTER (WHERE NOT (onground IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude) OR false)) AS present,
       count(DISTINCT latitude) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude) OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude) OR false)) AS present,
       count(DISTINCT longitude) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude) OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'aircraft_registration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE aircraft_registration IS NULL) AS nulls,
       count(*) FILTER (WHERE aircraft_registration = 'N/A') AS markers, count(*) FILTER (WHERE aircraft_registration = '') AS empties, count(*) FILTER (WHERE NOT (aircraft_registration IS NULL OR aircraft_registration IN ('N/A', ''))) AS present,
       count(DISTINCT aircraft_registration) FILTER (WHERE NOT (aircraft_registration IS NULL OR aircraft_registration IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'aircraft_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE aircraft_code IS NULL) AS nulls,
       count(*) FILTER (WHERE aircraft_code = 'N/A') AS markers, count(*) FILTER (WHERE aircraft_code = '') AS empties, count(*) FILTER (WHERE NOT (aircraft_code IS NULL OR aircraft_code IN ('N/A', ''))) AS present,
       count(DISTINCT aircraft_code) FILTER (WHERE NOT (aircraft_code IS NULL OR aircraft_code IN ('N/A', ''))) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (time IS NULL OR false)) AS present,
       count(DISTINCT time) FILTER (WHERE NOT (time IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'position_reports' AS table_name, day, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_at IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (received_at IS NULL OR false)) AS present,
       count(DISTINCT received_at) FILTER (WHERE NOT (received_at IS NULL OR false)) AS distinct_values
FROM reports GROUP BY day
UNION ALL SELECT 'flight_details' AS table_name, day, 'flight_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE flight_id IS NULL) AS nulls,
       count(*) FILTER (WHERE flight_id = 'N/A') AS markers, count(*) FILTER (WHERE flight_id = '') AS empties, count(*) FILTER (WHERE NOT (flight_id IS NULL OR flight_id IN ('N/A', ''))) AS present,
       count(DISTINCT flight_id) FILTER (WHERE NOT (flight_id IS NULL OR flight_id IN ('N/A', ''))) AS distinct_values
FROM details GROUP BY day
UNION ALL SELECT 'flight_details' AS table_name, day, 'aircraft_model' AS column_name, count(*) AS rows, count(*) FILTER (WHERE aircraft_model IS NULL) AS nulls,
       count(*) FILTER (WHERE aircraft_model = 'N/A') AS markers, count(*) FILTER (WHERE aircraft_model = '') AS empties, count(*) FILTER (WHERE NOT (aircraft_model IS NULL OR aircraft_model IN ('N/A', ''))) AS present,
       count(DISTINCT aircraft_model) FILTER (WHERE NOT (aircraft_model IS NULL OR aircraft_model IN ('N/A', ''))) AS distinct_values
FROM details GROUP BY day
UNION ALL SELECT 'flight_details' AS table_name, day, 'aircraft_country_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE aircraft_country_id IS NULL) AS nulls,
       count(*) FILTER (WHERE aircraft_country_id = 'N/A') AS markers, count(*) FILTER (WHERE aircraft_country_id = '') AS empties, count(*) FILTER (WHERE NOT (aircraft_country_id IS NULL OR aircraft_country_id IN ('N/A', ''))) AS present,
       count(DISTINCT aircraft_country_id) FILTER (WHERE NOT (aircraft_country_id IS NULL OR aircraft_country_id IN ('N/A', ''))) AS distinct_values
FROM details GROUP BY day
UNION ALL SELECT 'flight_details' AS table_name, day, 'fetched_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fetched_at IS NULL) AS nulls,
       0 AS markers, 0 AS empties, count(*) FILTER (WHERE NOT (fetched_at IS NULL OR false)) AS present,
       count(DISTINCT fetched_at) FILTER (WHERE NOT (fetched_at IS NULL OR false)) AS distinct_values
FROM details GROUP BY day
