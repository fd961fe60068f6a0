-- The airport dimension, as read back from its CSV files.
SELECT * FROM {{airports_dim}}
