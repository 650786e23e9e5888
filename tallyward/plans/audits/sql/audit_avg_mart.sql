WITH mart_rows (variant, first_key, second_key, measure) AS (
    SELECT 'correct', * EXCLUDE (partition_date) FROM ${avg_time_by_type_day}
    UNION ALL SELECT 'as_shipped', * EXCLUDE (partition_date) FROM ${avg_time_as_shipped}
), own_checks AS (
    SELECT 'correct', 'allowed_values', count(*) FROM mart_rows
    WHERE variant = 'correct'
        AND first_key NOT IN ('Hospital', 'Clinic', 'Urgent Care', 'Specialty Center')
    UNION ALL
    SELECT 'as_shipped', 'allowed_values', count(*) FROM mart_rows
    WHERE variant = 'as_shipped' AND first_key NOT IN ('Hospital', 'Clinic', 'Specialty Center')
)
SELECT * FROM ${mart_results}
