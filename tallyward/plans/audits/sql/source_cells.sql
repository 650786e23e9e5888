-- Every value of the source tables, as text.
SELECT 'src_facilities' AS dataset, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM src_facilities)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src_patients', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM src_patients)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src_visits', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM src_visits)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
