WITH nf3_facilities AS MATERIALIZED ${loaded_facilities},
nf3_patients AS MATERIALIZED ${loaded_patients},
nf3_visits AS MATERIALIZED ${loaded_visits},
counted_visits AS (
    SELECT * FROM src_visits WHERE CAST(visit_timestamp AS DATE) <= DATE '2001-09-30'
), results (suite, status) AS (
    SELECT 'layers', status FROM ${layer_results}
    UNION ALL SELECT 'avg_mart', status FROM ${audit_avg_mart} WHERE variant = 'correct'
    UNION ALL SELECT 'cost_mart', status FROM ${audit_cost_mart} WHERE variant = 'correct'
    UNION ALL SELECT 'min_mart', status FROM ${audit_min_mart} WHERE variant = 'correct'
), suites AS (
    SELECT suite,
        CAST(count(*) FILTER (status = 'passed') AS INTEGER) AS passed,
        CAST(count(*) FILTER (status = 'failed') AS INTEGER) AS failed,
        CAST(count(*) FILTER (status = 'skipped') AS INTEGER) AS skipped
    FROM results GROUP BY suite
)
SELECT *, if(sum(failed) OVER () = 0, 'success', 'unstable') AS verdict FROM suites
