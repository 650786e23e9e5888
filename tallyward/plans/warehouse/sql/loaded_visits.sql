-- The visits after a load. The ids of new visits are open, so they are null here.
SELECT id, patient_id, facility_id, visit_timestamp, treatment_cost, duration_minutes
FROM main.nf3_visits
UNION ALL
SELECT NULL, p.id, f.id, visit_timestamp, treatment_cost, duration_minutes
FROM ${valid_visits} s
JOIN ${loaded_facilities} f ON f.external_id = s.facility_id
JOIN ${loaded_patients} p ON p.external_id = s.patient_id
WHERE CAST(visit_timestamp AS DATE) <= DATE '2001-09-30' AND NOT EXISTS (
    SELECT 1 FROM main.nf3_visits v
    WHERE v.facility_id = f.id AND v.patient_id = p.id AND v.visit_timestamp = s.visit_timestamp
)
