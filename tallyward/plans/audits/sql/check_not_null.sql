WITH snapshot_counts AS (
    SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(avg_time_spent), NULL, avg_time_spent) AS avg_time_spent)
        FROM mart_snapshots
    )
), counts AS (
    SELECT dataset, column_name, null_rows AS violations, total_rows FROM ${profile_columns}
    UNION ALL
    SELECT 'mart_snapshots', column_name, violations, total_rows
    FROM snapshot_counts UNPIVOT (violations FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
)
SELECT dataset, column_name, if(violations = 0, 'passed', 'failed') AS status, violations, total_rows
FROM counts
