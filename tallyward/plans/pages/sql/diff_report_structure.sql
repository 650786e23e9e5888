WITH pages AS MATERIALIZED (
    SELECT page_id, headers, ['Facility Type', 'Visit Date', 'Average Time Spent'] AS labels,
        report_rows, mart_rows
    FROM ${reconcile_report} JOIN ${page_cells} USING (page_id)
    WHERE verdict NOT IN ('no_cells', 'uneven')
)
SELECT page_id, 'only_in_report' AS finding, column_name, report_rows, mart_rows
FROM (SELECT *, unnest(headers) AS column_name FROM pages) WHERE NOT list_contains(labels, column_name)
UNION
SELECT page_id, 'only_in_mart', column_name, report_rows, mart_rows
FROM (SELECT *, unnest(labels) AS column_name FROM pages) WHERE NOT list_contains(headers, column_name)
UNION
SELECT page_id, 'row_count', NULL, report_rows, mart_rows FROM pages WHERE report_rows <> mart_rows
