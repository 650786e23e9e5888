SELECT snapshot_id, count(*) AS page_count, count(*) FILTER (verdict <> 'equal') AS failed_pages,
    last(page_id ORDER BY captured_at, page_id) AS latest_page_id,
    last(verdict ORDER BY captured_at, page_id) AS latest_verdict
FROM ${reconcile_report} JOIN report_pages USING (page_id)
WHERE snapshot_id IS NOT NULL
GROUP BY 1
