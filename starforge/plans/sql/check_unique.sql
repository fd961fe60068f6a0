-- Non-null values shared by several rows of one table and snapshot.
WITH ap AS {{airports_dim}}, al AS {{airlines_dim}}, dt AS {{datetimes_dim}},
vals AS (
    SELECT 'airports_dim' AS table_name, 'airport_name' AS column_name, snapshot_id, airport_name AS v FROM ap
    UNION ALL SELECT 'airports_dim', 'airport_iata', snapshot_id, airport_iata FROM ap
    UNION ALL SELECT 'airports_dim', 'airport_icao', snapshot_id, airport_icao FROM ap
    UNION ALL SELECT 'airlines_dim', 'airline_iata', snapshot_id, airline_iata FROM al
    UNION ALL SELECT 'datetimes_dim', 'utc', snapshot_id, CAST(utc AS VARCHAR) FROM dt
),
g AS (SELECT table_name, column_name, snapshot_id, v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL),
cols AS (
    SELECT * FROM (VALUES ('airports_dim', 'airport_name'), ('airports_dim', 'airport_iata'),
                          ('airports_dim', 'airport_icao'), ('airlines_dim', 'airline_iata'),
                          ('datetimes_dim', 'utc')) AS c(table_name, column_name)
)
SELECT c.table_name, 'unique' AS rule, c.column_name,
       CAST(coalesce(sum(CASE WHEN g.n > 1 THEN g.n ELSE 0 END), 0) AS BIGINT) AS violations
FROM cols c LEFT JOIN g ON g.table_name = c.table_name AND g.column_name = c.column_name
GROUP BY c.table_name, c.column_name
