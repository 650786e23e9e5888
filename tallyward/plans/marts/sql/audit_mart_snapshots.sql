WITH counts AS (
    SELECT snapshot_id, count(*) AS total_rows,
        count(*) FILTER (facility_type IS NULL OR visit_date IS NULL
            OR avg_time_spent IS NULL OR isnan(avg_time_spent)) AS not_null,
        count(*) - count(DISTINCT {'type': facility_type, 'day': visit_date}) AS "unique",
        count(*) FILTER (coalesce(facility_type, '')
            NOT IN ('Hospital', 'Clinic', 'Urgent Care', 'Specialty Center')) AS allowed_values,
        count(*) FILTER (partition_date IS DISTINCT FROM strftime(visit_date, '%Y-%m')) AS "partition"
    FROM mart_snapshots GROUP BY 1
)
SELECT snapshot_id, check_name, if(violations = 0, 'passed', 'failed') AS status, violations, total_rows
FROM counts UNPIVOT (violations FOR check_name IN (not_null, "unique", allowed_values, "partition"))
