WITH starts AS (
    SELECT patient_id, visit_timestamp, count(*) AS row_count,
        visit_timestamp + to_minutes(max(duration_minutes)) AS ends_at
    FROM nf3_visits
    GROUP BY patient_id, visit_timestamp
)
SELECT patient_id, later.visit_timestamp, max(earlier.ends_at) AS busy_until, later.row_count
FROM starts later JOIN starts earlier USING (patient_id)
WHERE earlier.visit_timestamp < later.visit_timestamp AND earlier.ends_at > later.visit_timestamp
GROUP BY ALL
