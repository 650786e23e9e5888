WITH mart_rows (variant, first_key, second_key, measure) AS (
    SELECT 'correct', * EXCLUDE (partition_date) FROM ${min_time_by_facility_day}
    UNION ALL SELECT 'as_shipped', * EXCLUDE (partition_date) FROM ${min_time_as_shipped}
), own_checks AS (
    SELECT '', '', 0 WHERE false
)
SELECT * FROM ${mart_results}
