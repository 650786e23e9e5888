-- The verdict on every page; the statement that includes it defines shown and expected.
WITH counted AS (
    SELECT page_id, height, problem,
        (SELECT count(*) FROM shown s WHERE s.page_id = p.page_id) AS shown_rows,
        (SELECT count(*) FROM expected e WHERE e.page_id = p.page_id) AS mart_rows
    FROM ${page_cells} p
)
SELECT *, CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN shown_rows <> mart_rows THEN 'count_differs'
        WHEN page_id IN (SELECT page_id FROM (FROM shown EXCEPT ALL FROM expected)) THEN 'values_differ'
        ELSE 'equal'
    END AS verdict
FROM counted
