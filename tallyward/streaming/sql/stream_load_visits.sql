-- Of a key's copies the job takes the first to land among those of one micro-batch.
SELECT p.id AS patient_id, f.id AS facility_id, visit_timestamp, treatment_cost, duration_minutes
FROM ${valid_visits} s
JOIN nf3_facilities f ON f.external_id = s.facility_id
JOIN nf3_patients p ON p.external_id = s.patient_id
WHERE NOT EXISTS (
    SELECT 1 FROM nf3_visits v
    WHERE v.facility_id = f.id AND v.patient_id = p.id AND v.visit_timestamp = s.visit_timestamp
)
QUALIFY row_number() OVER (
    PARTITION BY p.id, f.id, visit_timestamp ORDER BY landed_on, treatment_cost, duration_minutes) = 1
