WITH stored (mart, partition_value, amount) AS (
    SELECT 'avg_time_by_type_day', partition_date, CAST(avg_time_spent AS DECIMAL(20, 2))
    FROM ${avg_time_by_type_day}
    UNION ALL
    SELECT 'cost_by_type_patient', facility_type_partition, sum_treatment_cost
    FROM ${cost_by_type_patient}
    UNION ALL
    SELECT 'min_time_by_facility_day', partition_date, min_time_spent
    FROM ${min_time_by_facility_day}
)
SELECT mart, partition_value, count(*) AS row_count,
    CAST(sum(amount) AS DECIMAL(30, 2)) AS value_total
FROM stored GROUP BY ALL
