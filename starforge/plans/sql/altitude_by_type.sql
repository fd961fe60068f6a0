-- Altitude statistics of airborne clean reports per type.
SELECT aircraft_code, count(*) AS reports, min(altitude) AS min_altitude,
       max(altitude) AS max_altitude, avg(altitude) AS avg_altitude
FROM {{clean_flights}} WHERE onground = 0 AND altitude IS NOT NULL GROUP BY ALL
