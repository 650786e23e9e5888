WITH frequencies AS (SELECT *, count(*) AS n FROM ${source_cells} GROUP BY ALL)
SELECT dataset, column_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
    CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_rows,
    count(cell) AS distinct_values,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
    CAST(max(length(cell)) FILTER (column_type = 'VARCHAR') AS INTEGER) AS max_length
FROM ${source_columns} LEFT JOIN frequencies USING (dataset, column_name)
GROUP BY ALL
