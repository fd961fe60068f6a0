-- Origins, then destination-only airports, with a complete lookup row.
WITH cf AS {{clean_flights}},
complete AS {{require_complete}},
origins AS (
    SELECT snapshot_id, origin_airport AS code, min(ingest_seq) AS first_seq, 0 AS role
    FROM cf WHERE origin_airport IS NOT NULL
      AND origin_airport IN (SELECT iata FROM complete) GROUP BY snapshot_id, origin_airport
),
dests AS (
    SELECT snapshot_id, destination_airport AS code, min(ingest_seq) AS first_seq, 1 AS role
    FROM cf WHERE destination_airport IS NOT NULL
      AND destination_airport IN (SELECT iata FROM complete)
      AND TRUE
    GROUP BY snapshot_id, destination_airport
),
codes AS (
    SELECT * FROM origins
    UNION ALL
    SELECT * FROM dests d
    WHERE NOT EXISTS (SELECT 1 FROM origins o WHERE o.snapshot_id = d.snapshot_id AND o.code = d.code)
)
SELECT a.snapshot_id,
       CAST(row_number() OVER (PARTITION BY a.snapshot_id ORDER BY a.role, a.first_seq) - 1 AS BIGINT) AS id,
       a.code AS airport_iata, k.airport AS airport_name, k.icao AS airport_icao,
       k.latitude AS airport_latitude, k.longitude AS airport_longitude,
       k.region_name AS airport_region_name, k.country_code AS airport_country_code
FROM codes a JOIN complete k ON k.iata = a.code
