-- Every column of the tables that rules and mappings may name.
SELECT * FROM ${source_columns}
UNION ALL SELECT 'nf3_facilities', column_name, column_type FROM (DESCRIBE nf3_facilities)
UNION ALL SELECT 'nf3_patients', column_name, column_type FROM (DESCRIBE nf3_patients)
UNION ALL SELECT 'nf3_visits', column_name, column_type FROM (DESCRIBE nf3_visits)
UNION ALL SELECT 'mart_snapshots', column_name, column_type FROM (DESCRIBE mart_snapshots)
