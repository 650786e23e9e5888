WITH lists AS (
    SELECT file_id, ['id', 'name', 'age', 'email'] AS wanted,
        list_filter(wanted, lambda name: NOT list_contains(header, name)) AS missing_columns,
        list_filter(header, lambda name, place:
            NOT list_contains(wanted, name) OR list_position(header, name) < place) AS extra_columns,
        list_filter(wanted, lambda name, place: list_position(header, name) <> place) AS misplaced_columns
    FROM ${roster_headers}
)
SELECT file_id,
    if(len(missing_columns) + len(extra_columns) + len(misplaced_columns) = 0, 'passed', 'failed') AS status,
    missing_columns, extra_columns, misplaced_columns
FROM lists
