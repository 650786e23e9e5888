WITH known AS (SELECT dataset, list(column_name) AS names FROM ${audited_columns} GROUP BY 1)
SELECT mapping_id,
    list_contains(s.names, coalesce(source_column, '')) AS source_found,
    list_contains(t.names, coalesce(target_column, '')) AS target_found,
    CASE WHEN source_found IS NULL OR target_found IS NULL THEN 'skipped'
        WHEN source_found AND target_found THEN 'passed' ELSE 'failed' END AS status
FROM column_mappings
LEFT JOIN known s ON s.dataset = source_table
LEFT JOIN known t ON t.dataset = target_table
