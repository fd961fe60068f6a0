-- For every half-hourly run and snapshot that gained a report or detail since the run before:
-- flights published from what had landed by then, and how many of them with a model.
WITH gains AS (
    SELECT snapshot_id, received_at AS landed_at FROM position_reports
    UNION ALL SELECT snapshot_id, fetched_at FROM flight_details
),
runs AS (
    SELECT DISTINCT snapshot_id, CAST(make_timestamp(
        CAST(ceil(epoch_us(landed_at) / 1800000000::DECIMAL(20, 0)) AS BIGINT) * 1800000000) AS TIMESTAMP) AS run_at
    FROM gains
),
firsts AS (
    SELECT u.run_at, r.* FROM runs u
    JOIN position_reports r ON r.snapshot_id = u.snapshot_id AND CAST(r.received_at AS TIMESTAMP) <= u.run_at
    WHERE aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
    QUALIFY row_number() OVER (PARTITION BY u.run_at, r.snapshot_id, flight_id ORDER BY r.ingest_seq) = 1
),
details AS (
    SELECT u.run_at, d.snapshot_id, flight_id, nullif(aircraft_model, 'N/A') AS aircraft_model
    FROM runs u
    JOIN flight_details d ON d.snapshot_id = u.snapshot_id AND CAST(d.fetched_at AS TIMESTAMP) <= u.run_at
    QUALIFY row_number() OVER (PARTITION BY u.run_at, d.snapshot_id, flight_id ORDER BY d.ingest_seq) = 1
),
counts AS (
    SELECT f.run_at, f.snapshot_id, count(*) AS flights, count(d.aircraft_model) AS with_model
    FROM firsts f
    LEFT JOIN details d ON d.run_at = f.run_at AND d.snapshot_id = f.snapshot_id AND d.flight_id = f.flight_id
    WHERE nullif(f.aircraft_registration, 'N/A') IS NOT NULL
    GROUP BY ALL
)
SELECT u.run_at, u.snapshot_id, coalesce(c.flights, 0) AS flights, coalesce(c.with_model, 0) AS with_model
FROM runs u
LEFT JOIN counts c ON c.run_at = u.run_at AND c.snapshot_id = u.snapshot_id
WHERE EXISTS (SELECT 1 FROM position_reports r
              WHERE r.snapshot_id = u.snapshot_id AND CAST(r.received_at AS TIMESTAMP) <= u.run_at)
