WITH sides AS (
    SELECT 'source' AS side, CAST(visit_timestamp AS DATE) AS visit_date FROM ${offered_visits}
    UNION ALL SELECT 'target', CAST(visit_timestamp AS DATE) FROM nf3_visits
)
SELECT visit_date, count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows,
    if(source_rows = target_rows, 'passed', 'failed') AS status
FROM sides GROUP BY ROLLUP (visit_date)
