-- Most frequent model per aircraft.
WITH cf AS {{clean_flights}},
m AS (
    SELECT aircraft_registration, aircraft_model, count(*) AS model_rows
    FROM cf WHERE aircraft_model IS NOT NULL GROUP BY aircraft_registration, aircraft_model
    QUALIFY row_number() OVER (PARTITION BY aircraft_registration ORDER BY model_rows DESC, aircraft_model) = 1
),
r AS (SELECT aircraft_registration, count(*) AS rows FROM cf GROUP BY ALL)
SELECT r.aircraft_registration, m.aircraft_model, coalesce(m.model_rows, 0) AS model_rows, r.rows
FROM r LEFT JOIN m ON m.aircraft_registration = r.aircraft_registration
