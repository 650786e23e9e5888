SELECT v.id, f.external_id AS facility_external_id, p.external_id AS patient_external_id,
    visit_timestamp, treatment_cost, duration_minutes, v.id IS NULL AS is_new
FROM ${loaded_visits} v
LEFT JOIN ${loaded_facilities} f ON f.id = v.facility_id
LEFT JOIN ${loaded_patients} p ON p.id = v.patient_id
