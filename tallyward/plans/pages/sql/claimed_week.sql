-- For every page, the rows of its snapshot's latest seven days.
SELECT * FROM ${claimed_rows} QUALIFY visit_date > max(visit_date) OVER (PARTITION BY page_id) - 7
