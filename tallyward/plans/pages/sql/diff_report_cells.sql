WITH numbered AS MATERIALIZED (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY side, page_id, facility_type, visit_date ORDER BY average NULLS LAST) AS INTEGER)
        AS occurrence
    FROM (SELECT 'report' AS side, * FROM ${shown_rows} UNION ALL SELECT 'mart', * FROM ${claimed_week})
    WHERE page_id IN (
        SELECT page_id FROM ${reconcile_report} WHERE verdict IN ('count_differs', 'values_differ'))
), pairs AS (
    SELECT page_id, facility_type, visit_date, occurrence, list(side) AS sides,
        max(average) FILTER (side = 'report') AS report_value,
        max(average) FILTER (side = 'mart') AS mart_value
    FROM numbered GROUP BY ALL
)
SELECT page_id, facility_type, visit_date, occurrence,
    if(len(sides) = 1, 'only_in_' || sides[1], 'value_differs') AS finding, report_value, mart_value
FROM pairs
WHERE len(sides) = 1 OR (report_value IS NULL) <> (mart_value IS NULL)
    OR abs(report_value - mart_value) > 1e-8 + 1e-5 * abs(mart_value)
