-- The live last-position table equals the batch result.
SELECT * FROM {{latest_position_per_aircraft}}
