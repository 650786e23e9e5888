WITH mart_rows (variant, first_key, second_key, measure) AS (
    SELECT 'correct', * EXCLUDE (facility_type_partition) FROM ${cost_by_type_patient}
    UNION ALL SELECT 'as_shipped', * EXCLUDE (facility_type_partition) FROM ${cost_as_shipped}
), own_checks AS (
    SELECT 'correct', 'value_range', count(*) FROM mart_rows WHERE variant = 'correct' AND measure < 0
    UNION ALL
    SELECT 'as_shipped', 'value_range', count(*) FROM mart_rows WHERE variant = 'as_shipped' AND measure < 0
)
SELECT * FROM ${mart_results}
