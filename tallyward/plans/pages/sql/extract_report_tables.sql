SELECT page_id, CAST(place % height AS INTEGER) AS row_no,
    cells[place] AS column_1, cells[height + place] AS column_2, cells[2 * height + place] AS column_3
FROM (SELECT *, unnest(range(1, height + 1)) AS place FROM ${page_cells})
