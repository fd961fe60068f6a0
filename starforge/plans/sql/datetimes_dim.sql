-- Distinct report seconds per snapshot with their UTC calendar parts.
WITH cf AS {{clean_flights}},
t AS (
    SELECT snapshot_id, time AS utc, min(ingest_seq) AS first_seq
    FROM cf WHERE time IS NOT NULL GROUP BY ALL
)
SELECT snapshot_id,
       CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY first_seq) - 1 AS BIGINT) AS id,
       utc,
       CAST(year(make_timestamp(utc * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(utc * 1000000)) AS INTEGER) AS month,
       CAST(day(make_timestamp(utc * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(utc * 1000000)) AS INTEGER) AS hour,
       CAST(minute(make_timestamp(utc * 1000000)) AS INTEGER) AS minute,
       CAST(second(make_timestamp(utc * 1000000)) AS INTEGER) AS second
FROM t
