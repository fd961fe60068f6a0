-- Flights appearing, continuing or disappearing from the previous scheduled snapshot.
WITH cf AS (SELECT DISTINCT snapshot_id, flight_id FROM {{clean_flights}}),
labels AS (SELECT DISTINCT snapshot_id FROM position_reports),
prev AS (
    SELECT strftime(strptime(snapshot_id, '%Y%m%dT%H%M') + INTERVAL 30 MINUTE, '%Y%m%dT%H%M') AS snapshot_id,
           flight_id FROM cf
),
j AS (
    SELECT coalesce(c.snapshot_id, p.snapshot_id) AS snapshot_id,
           c.flight_id IS NOT NULL AS in_cur, p.flight_id IS NOT NULL AS in_prev
    FROM cf c FULL JOIN prev p ON c.snapshot_id = p.snapshot_id AND c.flight_id = p.flight_id
),
counts AS (
    SELECT snapshot_id, count(*) FILTER (WHERE in_cur AND NOT in_prev) AS appeared,
           count(*) FILTER (WHERE in_cur AND in_prev) AS continued,
           count(*) FILTER (WHERE in_prev AND NOT in_cur) AS disappeared
    FROM j GROUP BY snapshot_id
)
SELECT l.snapshot_id, coalesce(appeared, 0) AS appeared, coalesce(continued, 0) AS continued,
       coalesce(disappeared, 0) AS disappeared
FROM labels l LEFT JOIN counts c ON c.snapshot_id = l.snapshot_id
WHERE l.snapshot_id > (SELECT min(snapshot_id) FROM labels)
