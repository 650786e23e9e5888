-- Every file with its header, which is empty if it has none.
SELECT file_id, coalesce(header, []) AS header
FROM (SELECT DISTINCT file_id FROM roster_lines)
LEFT JOIN (SELECT * FROM ${roster_records} WHERE is_header) USING (file_id)
