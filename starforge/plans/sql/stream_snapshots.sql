-- Published rows per snapshot and table, as the scheduled run publishes them.
SELECT * FROM {{_table_counts}}
