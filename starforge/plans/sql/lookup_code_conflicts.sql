-- Codes on several lookup rows with the row the dimensions use.
WITH k AS {{require_complete}}
SELECT 'airline_codes' AS table_name, iata_code AS code, count(*) AS rows, min(lookup_seq) AS chosen_seq
FROM airline_codes WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) >= 2
UNION ALL
SELECT 'airport_codes', a.iata, count(*), any_value(k.lookup_seq)
FROM airport_codes a LEFT JOIN k ON k.iata = a.iata
WHERE a.iata IS NOT NULL GROUP BY a.iata HAVING count(*) >= 2
