-- Every page with the list of its cells and the height of its three columns.
SELECT page_id, snapshot_id, coalesce(texts, []) AS cells, len(cells) // 3 AS height,
    [cells[height], cells[2 * height], cells[3 * height]] AS headers,
    CASE WHEN len(cells) = 0 THEN 'no_cells'
        WHEN len(cells) % 3 <> 0 THEN 'uneven'
        WHEN NOT list_has_all(headers, ['Facility Type', 'Visit Date', 'Average Time Spent'])
            THEN 'columns_differ'
    END AS problem
FROM report_pages
LEFT JOIN (
    SELECT page_id, list(cell_text ORDER BY cell_no) AS texts FROM ${extract_cell_texts} GROUP BY 1
) USING (page_id)
