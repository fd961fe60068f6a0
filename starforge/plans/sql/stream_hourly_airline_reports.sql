-- Distinct fleet reports per UTC hour of their fix and airline.
WITH r AS (
    SELECT DISTINCT ON (ingest_seq) * FROM {{filter_fleet}}
    WHERE time IS NOT NULL AND airline_iata IS NOT NULL AND airline_iata <> 'N/A'
)
SELECT CAST(make_timestamp((time - time % 3600) * 1000000) AS TIMESTAMPTZ) AS window_start,
       airline_iata, count(*) AS reports
FROM r GROUP BY ALL
