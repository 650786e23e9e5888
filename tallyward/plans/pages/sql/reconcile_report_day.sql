WITH shown AS MATERIALIZED (SELECT * FROM ${shown_rows} WHERE visit_date = DATE '2025-11-20'),
expected AS MATERIALIZED (SELECT * FROM ${claimed_rows} WHERE visit_date = DATE '2025-11-20')
SELECT page_id, verdict,
    if(verdict IN ('no_cells', 'uneven', 'columns_differ'), NULL, shown_rows) AS report_rows, mart_rows
FROM ${page_verdicts}
