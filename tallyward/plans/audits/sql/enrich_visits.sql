SELECT v.id, CAST(visit_timestamp AS DATE) AS visit_date, facility_name, facility_type,
    regexp_replace(concat(first_name, ' ', last_name), ${edge_white_space}, '', 'g') AS full_name,
    treatment_cost, duration_minutes
FROM nf3_visits v
LEFT JOIN nf3_facilities f ON f.id = v.facility_id
LEFT JOIN nf3_patients p ON p.id = v.patient_id
