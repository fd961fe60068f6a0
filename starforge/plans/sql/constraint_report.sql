-- Every declared constraint in one result.
SELECT * FROM {{check_primary_key}}
UNION ALL SELECT * FROM {{check_unique}}
UNION ALL SELECT * FROM {{check_not_null}}
UNION ALL SELECT * FROM {{check_length}}
UNION ALL SELECT * FROM {{check_foreign_key}}
