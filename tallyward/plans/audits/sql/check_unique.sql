SELECT patient_id, facility_id, visit_timestamp,
    row_number() OVER (PARTITION BY patient_id, facility_id, visit_timestamp
        ORDER BY landed_on, treatment_cost NULLS LAST, duration_minutes NULLS LAST) AS copy_no,
    treatment_cost, duration_minutes, landed_on
FROM src_visits
QUALIFY copy_no > 1
