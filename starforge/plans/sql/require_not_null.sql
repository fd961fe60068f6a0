-- Reports, markers nulled, that carry a registration.
SELECT * FROM {{sentinel_to_null}} WHERE aircraft_registration IS NOT NULL
