WITH counts (column_name, too_low, too_high, missing) AS (
    SELECT 'treatment_cost', count(*) FILTER (treatment_cost < 50),
        count(*) FILTER (treatment_cost > 5000), count(*) - count(treatment_cost)
    FROM src_visits
    UNION ALL
    SELECT 'duration_minutes', count(*) FILTER (duration_minutes < 15),
        count(*) FILTER (duration_minutes > 60), count(*) - count(duration_minutes)
    FROM src_visits
    UNION ALL
    SELECT 'avg_time_spent', 0, count(*) FILTER (if(isnan(avg_time_spent), NULL, avg_time_spent) > 60),
        count(*) - count(if(isnan(avg_time_spent), NULL, avg_time_spent))
    FROM mart_snapshots
)
SELECT column_name, check_name, too_low, too_high, missing,
    too_low + too_high + if(check_name = 'between', missing, 0) AS violations,
    if(violations = 0, 'passed', 'failed') AS status
FROM (SELECT *, unnest(['value_range', 'between']) AS check_name FROM counts)
