-- Published rows per snapshot and table.
SELECT * FROM {{_table_counts}}
