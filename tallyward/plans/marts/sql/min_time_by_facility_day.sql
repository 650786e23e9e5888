SELECT facility_name, CAST(visit_timestamp AS DATE) AS visit_date,
    min(duration_minutes) AS min_time_spent,
    strftime(CAST(visit_timestamp AS DATE), '%Y-%m') AS partition_date
FROM nf3_visits v JOIN nf3_facilities f ON f.id = v.facility_id
GROUP BY 1, 2
