-- Scheduled half-hourly runs between the first and last landed label with no report.
WITH b AS (
    SELECT min(strptime(snapshot_id, '%Y%m%dT%H%M')) AS lo, max(strptime(snapshot_id, '%Y%m%dT%H%M')) AS hi
    FROM position_reports
),
sched AS (SELECT unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS t FROM b)
SELECT strftime(t, '%Y%m%dT%H%M') AS snapshot_id, CAST(t AS TIMESTAMPTZ) AS snapshot_time
FROM sched
WHERE strftime(t, '%Y%m%dT%H%M') NOT IN (SELECT snapshot_id FROM position_reports)
