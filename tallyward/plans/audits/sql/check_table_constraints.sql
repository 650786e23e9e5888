WITH profile AS ${profile_columns},
limits (column_name, longest) AS (VALUES
    ('facility_name', 100), ('facility_type', 50), ('city', 50), ('state', 50),
    ('first_name', 50), ('last_name', 50)
), counts (dataset, column_name, constraint_name, violations) AS (
    SELECT dataset, column_name, 'not_null', null_rows FROM profile WHERE column_name <> 'landed_on'
    UNION ALL
    SELECT dataset, column_name, 'primary_key', total_rows - distinct_values FROM profile
    WHERE dataset || '.' || column_name IN ('src_facilities.facility_id', 'src_patients.patient_id')
    UNION ALL
    SELECT dataset, column_name, 'max_length', count(*) FILTER (length(cell) > longest)
    FROM ${source_columns} JOIN limits USING (column_name)
    LEFT JOIN ${source_cells} USING (dataset, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'visit_feed', 'treatment_cost', 'precision', count(*) FROM ${parsed_feed}
    WHERE regexp_matches(cost, '^[+-]?0*([1-9]\d{8}|9{8}\.99[5-9])')
)
SELECT * EXCLUDE (violations), if(violations = 0, 'passed', 'failed') AS status, violations FROM counts
