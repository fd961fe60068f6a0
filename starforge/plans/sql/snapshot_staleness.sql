-- Fix age relative to the snapshot time.
WITH r AS (
    SELECT snapshot_id,
           CAST(epoch(strptime(snapshot_id, '%Y%m%dT%H%M')) AS BIGINT) - time AS lag
    FROM {{clean_flights}} WHERE time IS NOT NULL
)
SELECT snapshot_id, count(*) AS with_time, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 900) AS stale, count(*) FILTER (WHERE lag < 0) AS future
FROM r GROUP BY snapshot_id
