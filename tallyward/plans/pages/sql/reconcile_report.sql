WITH shown AS MATERIALIZED ${shown_rows}, expected AS MATERIALIZED ${claimed_week}
SELECT page_id, verdict, if(verdict IN ('no_cells', 'uneven'), NULL, height - 1) AS report_rows, mart_rows
FROM ${page_verdicts}
