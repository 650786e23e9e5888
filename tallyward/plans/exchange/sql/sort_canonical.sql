SELECT row_number() OVER (ORDER BY duration_minutes NULLS LAST, facility_id NULLS LAST, landed_on,
        patient_id NULLS LAST, treatment_cost NULLS LAST, visit_timestamp NULLS LAST) AS row_no,
    duration_minutes, facility_id, landed_on, patient_id, treatment_cost, visit_timestamp
FROM src_visits
