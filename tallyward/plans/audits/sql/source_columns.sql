-- Every column of the source tables.
SELECT 'src_facilities' AS dataset, column_name, column_type FROM (DESCRIBE src_facilities)
UNION ALL SELECT 'src_patients', column_name, column_type FROM (DESCRIBE src_patients)
UNION ALL SELECT 'src_visits', column_name, column_type FROM (DESCRIBE src_visits)
