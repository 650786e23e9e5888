-- For every page, all rows of the snapshot that it claims to show.
SELECT page_id, coalesce(regexp_replace(facility_type, ${edge_white_space}, '', 'g'), '') AS facility_type,
    CAST(visit_date AS DATE) AS visit_date, if(isnan(avg_time_spent), NULL, avg_time_spent) AS average
FROM report_pages JOIN mart_snapshots USING (snapshot_id)
