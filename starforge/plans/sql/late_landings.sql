-- Landing times per snapshot and whether they came after the next run was due.
WITH r AS (SELECT DISTINCT ON (ingest_seq) snapshot_id, received_at FROM position_reports),
s AS (
    SELECT snapshot_id, count(*) AS reports, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at
    FROM r GROUP BY snapshot_id
)
SELECT *, CAST(floor((epoch_us(first_received_at)
           - CAST(epoch(strptime(snapshot_id, '%Y%m%dT%H%M')) AS BIGINT) * 1000000) / 1000000) AS BIGINT) AS delay_s,
       CAST(floor((epoch_us(first_received_at)
           - CAST(epoch(strptime(snapshot_id, '%Y%m%dT%H%M')) AS BIGINT) * 1000000) / 1000000) AS BIGINT) > 1800 AS late
FROM s
