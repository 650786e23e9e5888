SELECT id, external_id, first_name, last_name, date_of_birth, address, false AS is_new
FROM nf3_patients
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM nf3_patients)
        + row_number() OVER (ORDER BY patient_id, first_name, last_name, date_of_birth, address),
    patient_id, first_name, last_name, date_of_birth, address, true
FROM ${valid_patients}
WHERE patient_id NOT IN (SELECT external_id FROM nf3_patients)
