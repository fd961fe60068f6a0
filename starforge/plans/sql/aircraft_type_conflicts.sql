-- Aircraft seen under several type codes.
SELECT aircraft_registration, list_sort(list(DISTINCT aircraft_code)) AS codes,
       CAST(count(DISTINCT aircraft_code) AS INTEGER) AS n
FROM {{clean_flights}} GROUP BY ALL HAVING count(DISTINCT aircraft_code) >= 2
