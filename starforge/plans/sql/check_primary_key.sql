-- Null or repeated ids per snapshot in the five tables.
WITH f AS {{conform_flights_facts}}, ac AS {{aircrafts_dim}}, al AS {{airlines_dim}},
ap AS {{airports_dim}}, dt AS {{datetimes_dim}},
ids AS (
    SELECT 'conform_flights_facts' AS table_name, snapshot_id, id FROM f
    UNION ALL SELECT 'aircrafts_dim', snapshot_id, id FROM ac
    UNION ALL SELECT 'airlines_dim', snapshot_id, id FROM al
    UNION ALL SELECT 'airports_dim', snapshot_id, id FROM ap
    UNION ALL SELECT 'datetimes_dim', snapshot_id, id FROM dt
),
g AS (SELECT table_name, snapshot_id, id, count(*) AS n FROM ids GROUP BY ALL),
t AS (SELECT unnest(['conform_flights_facts', 'aircrafts_dim', 'airlines_dim', 'airports_dim', 'datetimes_dim']) AS table_name)
SELECT t.table_name, 'primary_key' AS rule, 'id' AS column_name,
       CAST(coalesce(sum(CASE WHEN g.id IS NULL OR g.n > 1 THEN g.n ELSE 0 END), 0) AS BIGINT) AS violations
FROM t LEFT JOIN g ON g.table_name = t.table_name GROUP BY t.table_name
