-- Rows per landed snapshot of each published table.
WITH labels AS (SELECT DISTINCT snapshot_id FROM position_reports),
grid AS (
    SELECT l.snapshot_id, t.table_name FROM labels l,
    (SELECT unnest(['airlines_dim', 'aircrafts_dim', 'airports_dim', 'datetimes_dim', 'flights_fact']) AS table_name) t
),
counts AS (
    SELECT 'flights_fact' AS table_name, snapshot_id, count(*) AS n FROM {{flights_fact}} GROUP BY ALL
    UNION ALL SELECT 'aircrafts_dim', snapshot_id, count(*) FROM {{aircrafts_dim}} GROUP BY ALL
    UNION ALL SELECT 'airlines_dim', snapshot_id, count(*) FROM {{airlines_dim}} GROUP BY ALL
    UNION ALL SELECT 'airports_dim', snapshot_id, count(*) FROM {{airports_dim}} GROUP BY ALL
    UNION ALL SELECT 'datetimes_dim', snapshot_id, count(*) FROM {{datetimes_dim}} GROUP BY ALL
)
SELECT g.snapshot_id, g.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN counts c ON c.snapshot_id = g.snapshot_id AND c.table_name = g.table_name
