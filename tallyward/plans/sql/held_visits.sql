-- The stored visits in natural ids.
SELECT p.external_id AS patient_id, f.external_id AS facility_id,
    visit_timestamp, treatment_cost, duration_minutes
FROM nf3_visits v
LEFT JOIN nf3_facilities f ON f.id = v.facility_id
LEFT JOIN nf3_patients p ON p.id = v.patient_id
