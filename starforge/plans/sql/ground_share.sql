-- Clean flights per snapshot by on-ground state.
SELECT snapshot_id, count(*) AS flights,
       count(*) FILTER (WHERE onground = 1) AS on_ground,
       count(*) FILTER (WHERE onground = 0) AS airborne,
       count(*) FILTER (WHERE onground IS NULL OR onground NOT IN (0, 1)) AS unknown,
       count(*) FILTER (WHERE onground = 1) / count(*) AS share_on_ground
FROM {{clean_flights}} GROUP BY snapshot_id
