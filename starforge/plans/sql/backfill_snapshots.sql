-- Published rows per snapshot and table for all landed snapshots.
SELECT * FROM {{_table_counts}}
