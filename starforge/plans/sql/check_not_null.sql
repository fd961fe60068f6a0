-- Airline dimension rows without a code.
SELECT 'airlines_dim' AS table_name, 'not_null' AS rule, 'airline_iata' AS column_name,
       count(*) FILTER (WHERE airline_iata IS NULL) AS violations
FROM {{airlines_dim}}
