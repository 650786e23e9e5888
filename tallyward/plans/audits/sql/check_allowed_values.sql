SELECT dataset, facility_type AS unexpected_value, count(*) AS row_count
FROM (
    SELECT 'src_facilities' AS dataset, facility_type FROM src_facilities
    UNION ALL SELECT 'mart_snapshots', facility_type FROM mart_snapshots
)
WHERE coalesce(facility_type, '') NOT IN ('Hospital', 'Clinic', 'Urgent Care', 'Specialty Center')
GROUP BY ALL
